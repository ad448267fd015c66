WITH spaced AS (
    SELECT
        website_session_id,
        created_at,
        lead(created_at, 19) OVER (PARTITION BY website_session_id ORDER BY created_at) AS twentieth_at
    FROM website_pageviews
),
robots AS (
    SELECT website_session_id
    FROM spaced ANTI JOIN web_orders USING (website_session_id)
    GROUP BY ALL
    HAVING bool_or(twentieth_at < created_at + INTERVAL 60 SECOND)
        OR max(created_at) > min(created_at) + INTERVAL 24 HOUR
),
all_rows (table_name, id, website_session_id, created_at, price_usd, copy_nr) AS (
    SELECT 'website_sessions', website_session_id, website_session_id, created_at, NULL, 1 FROM website_sessions
    UNION ALL
    SELECT
        'website_pageviews', website_pageview_id, website_session_id, created_at, NULL,
        row_number() OVER (PARTITION BY website_session_id, created_at, pageview_url ORDER BY website_pageview_id)
    FROM website_pageviews
    UNION ALL
    SELECT
        'web_orders', order_id, website_session_id, created_at, price_usd,
        row_number() OVER (
            PARTITION BY website_session_id, items_purchased, price_usd, cogs_usd, created_at ORDER BY order_id
        )
    FROM web_orders
)
SELECT
    table_name,
    date_trunc('month', created_at)::DATE AS month_start,
    CASE
        WHEN website_session_id NOT IN (SELECT website_session_id FROM website_sessions) THEN 'no_session'
        WHEN website_session_id IN (SELECT website_session_id FROM robots) THEN 'robot'
        WHEN copy_nr > 1 THEN 'repeat'
        ELSE 'kept'
    END AS outcome,
    count(*) AS row_count,
    min(id) AS min_id,
    max(id) AS max_id,
    sum(price_usd) AS revenue
FROM all_rows
GROUP BY 1, 2, 3
