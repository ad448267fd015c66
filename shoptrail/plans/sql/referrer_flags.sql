SELECT
    website_session_id,
    http_referer,
    if(contains(http_referer, 'gsearch'), 1, 0) AS gsearch_session1,
    if(contains(http_referer, 'bsearch'), 1, 0) AS bsearch_session1
FROM website_sessions s
WHERE s.created_at < DATE '2012-11-27' AND utm_source IS NULL
