WITH landings AS (
    SELECT DISTINCT ON (website_session_id) website_session_id, website_pageview_id AS view_id, pageview_url AS page
    FROM website_pageviews
    ORDER BY website_pageview_id
),
counts AS (
    SELECT
        page,
        count(*) FILTER (pageview_url IN ('/home', '/lander-1')) AS homepage,
        count(*) FILTER (pageview_url = '/products') AS products,
        count(*) FILTER (pageview_url = '/the-original-mr-fuzzy') AS mrfuzzy,
        count(*) FILTER (pageview_url = '/cart') AS cart,
        count(*) FILTER (pageview_url = '/shipping') AS shipping,
        count(*) FILTER (pageview_url = '/billing') AS billing,
        count(*) FILTER (pageview_url = '/thank-you-for-your-order') AS thank_you
    FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
    LEFT JOIN website_pageviews USING (website_session_id)
    LEFT JOIN landings USING (website_session_id)
    WHERE s.created_at BETWEEN TIMESTAMP '2012-06-19' AND TIMESTAMP '2012-07-28'
    GROUP BY ALL
)
SELECT
    page AS first_page_seen,
    products / nullif(homepage, 0) AS clicked_to_products,
    mrfuzzy / nullif(products, 0) AS clicked_to_mr_fuzzy,
    cart / nullif(mrfuzzy, 0) AS clicked_to_cart,
    shipping / nullif(cart, 0) AS clicked_to_shipping,
    billing / nullif(shipping, 0) AS clicked_to_billing,
    thank_you / nullif(billing, 0) AS clicked_to_finish_order
FROM counts
