SELECT
    utm_source,
    count(order_id) / count(DISTINCT website_session_id) AS conversion_rate,
    sum(price_usd) / count(DISTINCT website_session_id) AS revenue_per_session,
    sum(price_usd - cogs_usd) / nullif(sum(price_usd), 0) AS margin
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
GROUP BY ALL
