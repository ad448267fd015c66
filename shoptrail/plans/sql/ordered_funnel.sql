WITH RECURSIVE steps (pageview_url, step) AS (
    VALUES ('/home', 1), ('/lander-1', 1), ('/products', 2), ('/the-original-mr-fuzzy', 3), ('/cart', 4),
        ('/shipping', 5), ('/billing', 6), ('/billing-2', 6), ('/thank-you-for-your-order', 7)
),
hits AS (
    SELECT website_session_id, step, website_pageview_id AS view_id
    FROM website_pageviews JOIN steps USING (pageview_url)
),
passed AS (
    SELECT website_session_id, step, min(view_id) AS view_id FROM hits WHERE step = 1 GROUP BY ALL
    UNION ALL
    SELECT h.website_session_id, h.step, min(h.view_id)
    FROM passed p JOIN hits h ON h.website_session_id = p.website_session_id AND h.step = p.step + 1
    WHERE h.view_id > p.view_id
    GROUP BY ALL
),
depths AS (
    SELECT website_session_id, device_type, max(step) AS depth
    FROM website_sessions LEFT JOIN passed USING (website_session_id)
    GROUP BY ALL
)
SELECT
    device_type,
    step_nr,
    count(*) FILTER (depth >= step_nr) AS reached,
    count(*) FILTER (depth = step_nr) AS stopped
FROM (SELECT *, unnest(range(1, 8)) AS step_nr FROM depths)
GROUP BY ALL
