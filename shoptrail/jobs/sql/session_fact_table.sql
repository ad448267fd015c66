WITH steps (pageview_url, step) AS (
    VALUES ('/home', 1), ('/lander-1', 1), ('/products', 2), ('/the-original-mr-fuzzy', 3), ('/cart', 4),
        ('/shipping', 5), ('/billing', 6), ('/billing-2', 6), ('/thank-you-for-your-order', 7)
),
viewed AS (
    SELECT
        website_session_id,
        first(pageview_url ORDER BY website_pageview_id) AS landing_page,
        last(pageview_url ORDER BY website_pageview_id) AS exit_page,
        count(*) AS pageviews,
        (epoch_us(max(created_at)) - epoch_us(min(created_at))) // 1000000 AS duration_seconds,
        max(step) AS furthest_step
    FROM website_pageviews LEFT JOIN steps USING (pageview_url)
    GROUP BY ALL
)
SELECT
    website_session_id, s.created_at, device_type,
    coalesce(utm_source, if(http_referer IS NULL, 'direct', 'organic')) AS channel,
    landing_page, exit_page,
    coalesce(pageviews, 0) AS pageviews,
    duration_seconds,
    coalesce(furthest_step, 0) AS furthest_step,
    count(order_id) AS orders,
    coalesce(sum(price_usd), 0) AS revenue,
    coalesce(sum(cogs_usd), 0) AS cogs
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id) LEFT JOIN viewed USING (website_session_id)
GROUP BY ALL
