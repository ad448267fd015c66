WITH landings AS (
    SELECT DISTINCT ON (website_session_id) website_session_id, website_pageview_id AS view_id, pageview_url AS page
    FROM website_pageviews
    ORDER BY website_pageview_id
)
SELECT
    website_session_id,
    view_id AS first_pageview_id_seen,
    page AS pageview_url,
    if(page = '/home', 1, 0) AS home_session,
    if(page = '/lander-1', 1, 0) AS lander_session
FROM website_sessions s LEFT JOIN landings USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27' AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
