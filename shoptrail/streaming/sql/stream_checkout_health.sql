WITH windowed AS (
    SELECT
        pageview_url,
        time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2', '/thank-you-for-your-order')
)
SELECT
    window_start,
    count(*) FILTER (pageview_url IN ('/billing', '/billing-2')) AS billing_views,
    count(*) - billing_views AS thank_you_views,
    thank_you_views / nullif(billing_views, 0) AS completion_rate,
    billing_views >= 5 AND 4 * thank_you_views < billing_views AS alert
FROM windowed
GROUP BY window_start
