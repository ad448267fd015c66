SELECT
    CASE
        WHEN s.created_at > TIMESTAMP '2012-07-29' THEN 'after_test'
        WHEN s.created_at >= TIMESTAMP '2012-06-19' THEN 'during_test'
        ELSE 'before_test'
    END AS when_created,
    count(DISTINCT website_session_id) AS sessions_total,
    count(order_id) AS orders_total,
    orders_total / sessions_total * 100 AS cvr_rate_in_percentage,
    sum(price_usd) / sessions_total AS avg_revenue_per_session,
    sum(price_usd) AS revenue_total
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27' AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
GROUP BY when_created
ORDER BY when_created DESC
