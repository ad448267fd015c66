WITH step_pages (step_nr, pageview_url) AS (
    VALUES (1, '/home'), (1, '/lander-1'), (2, '/products'), (3, '/the-original-mr-fuzzy'), (4, '/cart'),
        (5, '/shipping'), (6, '/billing'), (6, '/billing-2')
),
viewed AS (
    SELECT website_session_id, max(step_nr) AS highest
    FROM website_pageviews JOIN step_pages USING (pageview_url)
    GROUP BY ALL
),
sales AS (SELECT website_session_id, sum(price_usd) AS revenue FROM web_orders GROUP BY ALL),
visits AS (
    SELECT
        coalesce(utm_source, if(http_referer IS NULL, 'direct', 'organic')) AS channel,
        device_type,
        if(revenue IS NULL, coalesce(highest, 0), 7) AS depth,
        revenue
    FROM website_sessions LEFT JOIN viewed USING (website_session_id) LEFT JOIN sales USING (website_session_id)
    WHERE created_at < TIMESTAMP '2012-11-27'
),
cells AS (
    SELECT channel, device_type, step_nr, count(*) AS entered, count(*) FILTER (depth > step_nr) AS passed
    FROM visits JOIN (SELECT DISTINCT step_nr FROM step_pages) ON depth >= step_nr
    GROUP BY ALL
),
steps AS (SELECT step_nr, sum(entered) AS e, sum(passed) AS p FROM cells GROUP BY ALL)
SELECT
    cells.*,
    p / e AS shop_rate,
    greatest(entered * p - passed * e, 0) / e AS missed_sessions,
    if(p = 0, 0, missed_sessions * (SELECT coalesce(sum(revenue), 0) FROM visits) / p) AS extra_revenue
FROM cells JOIN steps USING (step_nr)
