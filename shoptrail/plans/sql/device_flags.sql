SELECT
    month(s.created_at) AS month_nr,
    website_session_id,
    s.created_at, utm_source, utm_campaign, device_type, order_id,
    if(device_type = 'mobile', 1, 0) AS mobile_session,
    if(device_type = 'desktop', 1, 0) AS desktop_session,
    if(device_type = 'mobile' AND order_id IS NOT NULL, 1, 0) AS mobile_order,
    if(device_type = 'desktop' AND order_id IS NOT NULL, 1, 0) AS desktop_order
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27' AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
