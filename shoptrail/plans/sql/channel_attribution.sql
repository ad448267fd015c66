WITH credited AS (
    SELECT
        *,
        coalesce(utm_source = 'gsearch', contains(http_referer, 'gsearch')) AS gsearch,
        coalesce(utm_source = 'bsearch', contains(http_referer, 'bsearch')) AS bsearch,
        utm_source = 'socialbook' AS socialbook
    FROM website_sessions
)
SELECT
    month(s.created_at) AS month_nr,
    website_session_id,
    order_id,
    utm_source,
    if(utm_source = 'gsearch', 1, 0) AS gsearch_session,
    if(utm_source = 'bsearch', 1, 0) AS bsearch_session,
    if(gsearch, 1, 0) AS gsearch_total,
    if(bsearch, 1, 0) AS bsearch_total,
    if(socialbook, 1, 0) AS socialbook_total,
    if(gsearch AND order_id IS NOT NULL, 1, 0) AS gsearch_order,
    if(bsearch AND order_id IS NOT NULL, 1, 0) AS bsearch_order,
    if(socialbook AND order_id IS NOT NULL, 1, 0) AS socialbook_order
FROM credited s LEFT JOIN web_orders o USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27'
