WITH paused AS (
    SELECT
        *,
        created_at > lag(created_at) OVER (PARTITION BY website_session_id ORDER BY created_at) + INTERVAL 30 MINUTE
            AS after_pause
    FROM website_pageviews
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY website_session_id ORDER BY created_at) AS spell
    FROM paused
)
SELECT
    website_session_id,
    min(created_at) AS spell_start,
    max(created_at) AS spell_end,
    count(*) AS pageviews,
    count(*) FILTER (pageview_url = '/thank-you-for-your-order') > 0 AS reached_thank_you
FROM numbered
GROUP BY website_session_id, spell
