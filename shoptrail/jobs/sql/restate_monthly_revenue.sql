WITH deciding AS (
    SELECT DISTINCT ON (order_id) * FROM order_changes ORDER BY change_id DESC
),
merged AS (
    SELECT order_id, website_session_id, items_purchased, price_usd, cogs_usd, created_at, change_id AS last_change_id
    FROM deciding
    WHERE change_type <> 'delete'
    UNION ALL
    SELECT *, NULL FROM web_orders ANTI JOIN deciding USING (order_id)
),
reported AS (
    SELECT
        month(s.created_at) AS month,
        count(order_id) AS orders_before,
        coalesce(sum(price_usd), 0) AS revenue_before
    FROM website_sessions s LEFT JOIN web_orders USING (website_session_id)
    WHERE s.created_at < DATE '2012-11-27' AND utm_source = 'gsearch'
    GROUP BY ALL
),
corrected AS (
    SELECT
        month(s.created_at) AS month,
        count(order_id) AS orders_after,
        coalesce(sum(price_usd), 0) AS revenue_after
    FROM website_sessions s LEFT JOIN merged USING (website_session_id)
    WHERE s.created_at < DATE '2012-11-27' AND utm_source = 'gsearch'
    GROUP BY ALL
)
SELECT *, (orders_before, revenue_before) <> (orders_after, revenue_after) AS restated
FROM reported JOIN corrected USING (month)
