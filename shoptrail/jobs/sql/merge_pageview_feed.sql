WITH new_views AS (
    SELECT DISTINCT ON (website_pageview_id) *
    FROM pageview_feed ANTI JOIN website_pageviews USING (website_pageview_id)
    WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL
    ORDER BY received_at
)
SELECT * FROM new_views
UNION ALL
SELECT *, NULL FROM website_pageviews
