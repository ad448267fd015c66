SELECT
    utm_source,
    sum(items_purchased)::BIGINT AS units,
    sum(price_usd) AS revenue,
    sum(cogs_usd) AS cogs
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
GROUP BY ALL
