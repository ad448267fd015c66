SELECT
    website_session_id,
    (SELECT min(website_pageview_id) FROM website_pageviews v WHERE v.website_session_id = s.website_session_id)
        AS first_pageview_id
FROM website_sessions s
WHERE s.created_at BETWEEN TIMESTAMP '2012-06-19' AND TIMESTAMP '2012-07-28'
