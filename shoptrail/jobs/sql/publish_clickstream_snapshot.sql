WITH all_rows (table_name, id, website_session_id, created_at, price_usd) AS (
    SELECT 'website_sessions', website_session_id, website_session_id, created_at, NULL FROM website_sessions
    UNION ALL
    SELECT 'website_pageviews', website_pageview_id, website_session_id, created_at, NULL FROM website_pageviews
    UNION ALL
    SELECT 'web_orders', order_id, website_session_id, created_at, price_usd FROM web_orders
)
SELECT
    table_name,
    date_trunc('month', created_at)::DATE AS month_start,
    count(*) AS row_count,
    min(id) AS min_id,
    max(id) AS max_id,
    count(DISTINCT website_session_id) AS sessions,
    sum(price_usd) AS revenue
FROM all_rows
GROUP BY ALL
