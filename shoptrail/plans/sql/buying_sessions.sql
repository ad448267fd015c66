SELECT
    website_session_id,
    count(*) AS orders,
    sum(items_purchased)::BIGINT AS units,
    sum(price_usd) AS revenue,
    sum(cogs_usd) AS cogs
FROM web_orders
GROUP BY ALL
