WITH landings AS (
    SELECT DISTINCT ON (website_session_id) website_session_id, website_pageview_id AS view_id, pageview_url AS page
    FROM website_pageviews
    ORDER BY website_pageview_id
)
SELECT website_session_id, view_id AS first_pageview_id, page AS pageview_url
FROM website_sessions s LEFT JOIN landings USING (website_session_id)
WHERE s.created_at BETWEEN TIMESTAMP '2012-06-19' AND TIMESTAMP '2012-07-28'
