WITH landings AS (
    SELECT DISTINCT ON (website_session_id) website_session_id, website_pageview_id AS view_id, pageview_url AS page
    FROM website_pageviews
    ORDER BY website_pageview_id
),
records AS (
    SELECT
        *,
        if(s.created_at::DATE BETWEEN '2012-06-19' AND '2012-07-28', page, NULL) AS tested_page,
        s.created_at >= DATE '2012-07-29' AS later
    FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
    LEFT JOIN landings USING (website_session_id)
    WHERE s.created_at < DATE '2012-11-27' AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
)
SELECT
    count(DISTINCT website_session_id) FILTER (tested_page = '/home') AS home_sessions,
    count(DISTINCT website_session_id) FILTER (tested_page = '/lander-1') AS lander_sessions,
    count(order_id) FILTER (tested_page = '/home') / nullif(home_sessions, 0) AS home_rate,
    count(order_id) FILTER (tested_page = '/lander-1') / nullif(lander_sessions, 0) AS lander_rate,
    count(DISTINCT website_session_id) FILTER (later) AS later_sessions,
    avg(price_usd) FILTER (later) AS avg_order_value,
    (lander_rate - home_rate) * later_sessions AS extra_orders,
    extra_orders * avg_order_value AS extra_revenue
FROM records
