SELECT
    s.website_session_id,
    s.created_at AS session_at,
    utm_source, order_id, price_usd,
    (epoch_us(o.created_at) - epoch_us(s.created_at)) // 1000000 AS seconds_to_order
FROM website_sessions s
LEFT JOIN web_orders o
    ON o.website_session_id = s.website_session_id
    AND o.created_at BETWEEN s.created_at AND s.created_at + INTERVAL 1 HOUR
