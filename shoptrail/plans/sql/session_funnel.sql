WITH landings AS (
    SELECT DISTINCT ON (website_session_id) website_session_id, website_pageview_id AS view_id, pageview_url AS page
    FROM website_pageviews
    ORDER BY website_pageview_id
),
steps (pageview_url, step) AS (
    VALUES ('/home', 1), ('/lander-1', 1), ('/products', 2), ('/the-original-mr-fuzzy', 3), ('/cart', 4),
        ('/shipping', 5), ('/billing', 6), ('/billing-2', 6), ('/thank-you-for-your-order', 7)
),
reached AS (
    SELECT website_session_id, step FROM website_pageviews JOIN steps USING (pageview_url)
    UNION
    SELECT website_session_id, 8 FROM web_orders
),
entered AS (
    SELECT website_session_id, page, unnest(range(1, 9)) AS step
    FROM website_sessions s JOIN landings USING (website_session_id)
    WHERE s.created_at BETWEEN TIMESTAMP '2012-06-19' AND TIMESTAMP '2012-07-28' AND page IN ('/home', '/lander-1')
),
counts AS (
    SELECT page, step, count(reached.step) AS sessions
    FROM entered LEFT JOIN reached USING (website_session_id, step)
    GROUP BY ALL
)
SELECT
    page AS first_page_seen,
    step AS step_nr,
    sessions,
    sessions / nullif(lag(sessions) OVER (PARTITION BY page ORDER BY step), 0) AS step_rate
FROM counts
