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
    count(*) FILTER (gsearch) AS gsearch_sessions,
    count(*) FILTER (bsearch) AS bsearch_sessions,
    count(*) FILTER (socialbook) AS socialbook_sessions,
    count(order_id) FILTER (gsearch) AS gsearch_orders,
    count(order_id) FILTER (bsearch) AS bsearch_orders,
    count(order_id) FILTER (socialbook) AS socialbook_orders
FROM credited s LEFT JOIN web_orders o USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27'
GROUP BY ALL
