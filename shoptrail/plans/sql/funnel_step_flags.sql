WITH landings AS (
    SELECT DISTINCT ON (website_session_id) website_session_id, website_pageview_id AS view_id, pageview_url AS page
    FROM website_pageviews
    ORDER BY website_pageview_id
)
SELECT
    website_session_id,
    page AS first_page_seen,
    website_pageview_id, pageview_url, s.created_at, order_id,
    if(pageview_url IN ('/home', '/lander-1'), 1, 0) AS homepage_view,
    if(pageview_url = '/products', 1, 0) AS products_view,
    if(pageview_url = '/the-original-mr-fuzzy', 1, 0) AS mrfuzzy_view,
    if(pageview_url = '/cart', 1, 0) AS cart_view,
    if(pageview_url = '/shipping', 1, 0) AS shipping_view,
    if(pageview_url = '/billing', 1, 0) AS billing_view,
    if(pageview_url = '/thank-you-for-your-order', 1, 0) AS thank_you_view
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
LEFT JOIN website_pageviews USING (website_session_id)
LEFT JOIN landings USING (website_session_id)
WHERE s.created_at BETWEEN TIMESTAMP '2012-06-19' AND TIMESTAMP '2012-07-28'
