WITH hosts AS (
    SELECT
        date_trunc('month', s.created_at)::DATE AS month_start,
        regexp_extract(lower(http_referer), '://(?:www\.)?([^/?#:]*)', 1) AS host,
        count(DISTINCT website_session_id) AS sessions,
        count(order_id) AS orders
    FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
    WHERE utm_source IS NULL AND host <> ''
    GROUP BY ALL
)
SELECT
    month_start,
    host,
    row_number() OVER (PARTITION BY month_start ORDER BY sessions DESC, host) AS position,
    sessions,
    orders
FROM hosts
QUALIFY position <= 10
