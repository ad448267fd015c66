WITH step_pages (step_nr, pageview_url) AS (
    VALUES (1, '/products'), (1, '/the-original-mr-fuzzy'), (2, '/cart'), (3, '/billing'), (3, '/billing-2'),
        (4, '/thank-you-for-your-order')
),
step_views AS (
    SELECT website_session_id, step_nr, count(*) AS views
    FROM website_pageviews JOIN step_pages USING (pageview_url)
    GROUP BY ALL
),
sales AS (SELECT website_session_id, sum(price_usd) AS revenue FROM web_orders GROUP BY ALL),
matches (website_session_id, dimension, segment) AS (
    SELECT website_session_id, 'campaign', utm_campaign FROM website_sessions
    WHERE utm_campaign IN ('brand', 'pilot', 'gift_week')
    UNION ALL
    SELECT website_session_id, 'device', device_type FROM website_sessions
    WHERE device_type IN ('desktop', 'mobile', 'tablet')
    UNION ALL
    SELECT website_session_id, 'source', utm_source FROM website_sessions
    WHERE utm_source IN ('gsearch', 'newsletter', 'partnerlink')
    UNION ALL
    SELECT website_session_id, 'engine', engine
    FROM website_sessions, unnest(['gsearch', 'bsearch', 'dogsearch']) AS engines (engine)
    WHERE utm_source IS NULL AND contains(http_referer, engine)
)
SELECT
    date_trunc('month', created_at)::DATE AS month_start,
    dimension,
    coalesce(segment, 'other') AS segment,
    step_nr,
    count(*) AS sessions,
    count(views) AS reached,
    coalesce(sum(views), 0) AS views,
    coalesce(sum(revenue) FILTER (views > 0), 0) AS revenue
FROM website_sessions
CROSS JOIN unnest(['campaign', 'device', 'source', 'engine']) AS dimensions (dimension)
CROSS JOIN (SELECT DISTINCT step_nr FROM step_pages)
LEFT JOIN matches USING (website_session_id, dimension)
LEFT JOIN step_views USING (website_session_id, step_nr)
LEFT JOIN sales USING (website_session_id)
GROUP BY 1, 2, 3, 4
