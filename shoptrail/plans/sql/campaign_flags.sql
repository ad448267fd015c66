SELECT
    website_session_id,
    month(s.created_at) AS month_nr,
    utm_campaign,
    order_id,
    if(utm_campaign = 'nonbrand' AND order_id IS NOT NULL, 1, 0) AS nonbrand_order,
    if(utm_campaign = 'brand' AND order_id IS NOT NULL, 1, 0) AS brand_order,
    if(utm_campaign = 'nonbrand', 1, 0) AS nonbrand_session,
    if(utm_campaign = 'brand', 1, 0) AS brand_session
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27' AND utm_source = 'gsearch'
