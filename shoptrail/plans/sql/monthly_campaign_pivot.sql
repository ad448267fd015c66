SELECT
    month(s.created_at) AS month_nr,
    count(order_id) FILTER (utm_campaign = 'nonbrand') AS nonbrand_orders,
    count(order_id) FILTER (utm_campaign = 'brand') AS brand_orders,
    count(*) FILTER (utm_campaign = 'nonbrand') AS nonbrand_sessions,
    count(*) FILTER (utm_campaign = 'brand') AS brand_sessions
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27' AND utm_source = 'gsearch'
GROUP BY ALL
