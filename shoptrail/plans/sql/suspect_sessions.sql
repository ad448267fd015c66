WITH counted AS (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY website_session_id ORDER BY epoch_us(created_at)
            RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
        ) AS in_minute
    FROM website_pageviews
)
SELECT
    website_session_id,
    count(*) AS pageviews,
    max(in_minute) AS peak_per_minute,
    (epoch_us(max(created_at)) - epoch_us(min(created_at))) // 1000000 AS span_seconds,
    count(*) / (SELECT count(*) FROM website_pageviews) AS view_share
FROM counted
GROUP BY website_session_id
HAVING peak_per_minute >= 20 OR span_seconds > 86400
