SELECT website_session_id, count(order_id) AS orders, coalesce(sum(price_usd), 0) AS revenue
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
GROUP BY ALL
