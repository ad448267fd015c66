WITH linked AS (
    SELECT
        *,
        lead(created_at) OVER (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id) AS left_at
    FROM website_pageviews
),
dwells AS (
    SELECT pageview_url, (epoch_us(left_at) - epoch_us(created_at)) // 1000000 AS dwell FROM linked
)
SELECT
    pageview_url,
    count(*) AS timed_views,
    avg(dwell) AS mean_seconds,
    list(dwell ORDER BY dwell)[(count(*) + 1) // 2] AS median_seconds,
    list(dwell ORDER BY dwell)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM dwells
WHERE dwell <= 1800
GROUP BY pageview_url
