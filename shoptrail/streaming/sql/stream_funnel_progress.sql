WITH steps (pageview_url, step) AS (
    VALUES ('/home', 1), ('/lander-1', 1), ('/products', 2), ('/the-original-mr-fuzzy', 3), ('/cart', 4),
        ('/shipping', 5), ('/billing', 6), ('/billing-2', 6), ('/thank-you-for-your-order', 7)
)
SELECT
    website_session_id,
    first(pageview_url ORDER BY website_pageview_id) AS landing_page,
    last(pageview_url ORDER BY website_pageview_id) AS current_page,
    count(*) AS pageviews,
    coalesce(max(step), 0) AS furthest_step,
    count(DISTINCT step) AS steps_seen
FROM website_pageviews LEFT JOIN steps USING (pageview_url)
GROUP BY ALL
