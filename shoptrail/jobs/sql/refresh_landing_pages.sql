WITH new_views AS (
    SELECT DISTINCT ON (website_pageview_id) *
    FROM pageview_feed ANTI JOIN website_pageviews USING (website_pageview_id)
    WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL
    ORDER BY received_at
),
earlier AS (
    SELECT DISTINCT ON (website_session_id)
        website_session_id, website_pageview_id AS old_pageview_id, pageview_url AS old_url
    FROM website_pageviews
    ORDER BY website_pageview_id
),
later AS (
    SELECT DISTINCT ON (website_session_id)
        website_session_id, website_pageview_id AS new_pageview_id, pageview_url AS new_url
    FROM (FROM website_pageviews UNION ALL BY NAME FROM new_views)
    ORDER BY website_pageview_id
)
SELECT
    website_session_id,
    if(old_pageview_id IS NULL, 'insert', 'update') AS action,
    old_pageview_id, old_url, new_pageview_id, new_url
FROM later LEFT JOIN earlier USING (website_session_id)
WHERE old_pageview_id IS DISTINCT FROM new_pageview_id
