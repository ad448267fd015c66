WITH landings AS (
    SELECT DISTINCT ON (website_session_id) website_session_id, website_pageview_id AS view_id, pageview_url AS page
    FROM website_pageviews
    ORDER BY website_pageview_id
)
SELECT
    s.created_at::DATE - dayofweek(s.created_at)::INT AS week_start,
    count(DISTINCT website_session_id) FILTER (page = '/home') AS home_sessions,
    count(DISTINCT website_session_id) FILTER (page = '/lander-1') AS lander_sessions,
    count(DISTINCT website_session_id) - home_sessions - lander_sessions AS other_sessions,
    count(order_id) FILTER (page = '/home') AS home_orders,
    count(order_id) FILTER (page = '/lander-1') AS lander_orders,
    home_orders / nullif(home_sessions, 0) AS home_rate,
    lander_orders / nullif(lander_sessions, 0) AS lander_rate
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
LEFT JOIN landings USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27' AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
GROUP BY week_start
