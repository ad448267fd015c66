SELECT
    website_session_id,
    s.created_at,
    month(s.created_at) AS month_nr,
    utm_source,
    order_id, items_purchased, price_usd, cogs_usd
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27' AND utm_source = 'gsearch'
