SELECT DISTINCT ON (website_pageview_id)
    *,
    count(*) OVER (PARTITION BY website_pageview_id) AS deliveries,
    received_at > created_at + INTERVAL 1 HOUR AS late
FROM pageview_feed
WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL
ORDER BY received_at
