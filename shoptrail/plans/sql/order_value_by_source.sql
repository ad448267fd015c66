SELECT utm_source, avg(price_usd) AS avg_order_value
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
GROUP BY ALL
