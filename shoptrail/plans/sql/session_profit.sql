SELECT website_session_id, sum(price_usd - cogs_usd) AS profit_usd, (profit_usd * 100)::BIGINT AS profit_cents
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
GROUP BY website_session_id
