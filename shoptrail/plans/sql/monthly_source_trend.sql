SELECT
    month(s.created_at) AS month,
    count(DISTINCT website_session_id) AS number_of_sessions,
    count(order_id) AS number_of_orders,
    sum(items_purchased)::BIGINT AS number_of_sold_products,
    sum(price_usd) AS total_revenue,
    sum(cogs_usd) AS total_cogs,
    (total_revenue - total_cogs) / nullif(total_revenue, 0) AS avg_margin,
    total_revenue / number_of_orders AS avg_order_value
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27' AND utm_source = 'gsearch'
GROUP BY 1
