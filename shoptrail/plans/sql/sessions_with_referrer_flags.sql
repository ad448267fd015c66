SELECT
    website_session_id,
    utm_source,
    if(flagged, if(contains(http_referer, 'gsearch'), 1, 0), NULL) AS gsearch_session1,
    if(flagged, if(contains(http_referer, 'bsearch'), 1, 0), NULL) AS bsearch_session1
FROM (SELECT *, utm_source IS NULL AND s.created_at < DATE '2012-11-27' AS flagged FROM website_sessions s)
