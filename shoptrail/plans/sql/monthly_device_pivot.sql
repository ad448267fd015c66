SELECT
    month(s.created_at) AS month_nr,
    count(*) FILTER (device_type = 'mobile') AS mobile_sessions,
    count(*) FILTER (device_type = 'desktop') AS desktop_sessions,
    count(order_id) FILTER (device_type = 'mobile') AS mobile_orders,
    count(order_id) FILTER (device_type = 'desktop') AS desktop_orders
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27' AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
GROUP BY ALL
