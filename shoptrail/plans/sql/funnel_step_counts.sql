WITH landings AS (
    SELECT DISTINCT ON (website_session_id) website_session_id, website_pageview_id AS view_id, pageview_url AS page
    FROM website_pageviews
    ORDER BY website_pageview_id
)
SELECT
    page AS first_page_seen,
    count(*) FILTER (pageview_url IN ('/home', '/lander-1')) AS total_homepage_views,
    count(*) FILTER (pageview_url = '/products') AS total_products_pageviews,
    count(*) FILTER (pageview_url = '/the-original-mr-fuzzy') AS total_mrfuzzy_pageviews,
    count(*) FILTER (pageview_url = '/cart') AS total_cart_pageviews,
    count(*) FILTER (pageview_url = '/shipping') AS total_shipping_pageviews,
    count(*) FILTER (pageview_url = '/billing') AS total_billing_pageviews,
    count(*) FILTER (pageview_url = '/thank-you-for-your-order') AS total_thank_you_pageviews
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
LEFT JOIN website_pageviews USING (website_session_id)
LEFT JOIN landings USING (website_session_id)
WHERE s.created_at BETWEEN TIMESTAMP '2012-06-19' AND TIMESTAMP '2012-07-28'
GROUP BY ALL
