SELECT
    month(s.created_at) AS month_nr,
    website_session_id,
    order_id,
    utm_source,
    if(utm_source = 'gsearch', 1, 0) AS gsearch_session,
    if(utm_source = 'bsearch', 1, 0) AS bsearch_session,
    if(utm_source = 'socialbook', 1, 0) AS socialbook_session,
    if(utm_source IS NULL, if(contains(http_referer, 'gsearch'), 1, 0), NULL) AS gsearch_session1,
    if(utm_source IS NULL, if(contains(http_referer, 'bsearch'), 1, 0), NULL) AS bsearch_session1
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27'
