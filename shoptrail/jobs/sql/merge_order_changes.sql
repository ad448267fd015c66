WITH deciding AS (
    SELECT DISTINCT ON (order_id) * FROM order_changes ORDER BY change_id DESC
),
merged AS (
    SELECT order_id, website_session_id, items_purchased, price_usd, cogs_usd, created_at, change_id AS last_change_id
    FROM deciding
    WHERE change_type <> 'delete'
    UNION ALL
    SELECT *, NULL FROM web_orders ANTI JOIN deciding USING (order_id)
)
SELECT * FROM merged
