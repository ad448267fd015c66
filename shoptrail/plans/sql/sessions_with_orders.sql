SELECT website_session_id, s.created_at, order_id, price_usd
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
