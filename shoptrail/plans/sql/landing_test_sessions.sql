WITH landings AS (
    SELECT DISTINCT ON (website_session_id) website_session_id, website_pageview_id AS view_id, pageview_url AS page
    FROM website_pageviews
    ORDER BY website_pageview_id
)
SELECT
    month(s.created_at) AS month_nr,
    strftime(s.created_at, '%U')::INT AS week_nr,
    min(s.created_at::DATE) OVER (PARTITION BY week_nr) AS week_start_date,
    website_session_id,
    s.created_at,
    CASE
        WHEN s.created_at > TIMESTAMP '2012-07-29' THEN 'after_test'
        WHEN s.created_at >= TIMESTAMP '2012-06-19' THEN 'during_test'
        ELSE 'before_test'
    END AS when_created,
    utm_source, utm_campaign,
    page AS first_page_seen,
    if(page = '/home', 1, 0) AS home_session,
    if(page = '/lander-1', 1, 0) AS lander_session,
    order_id, price_usd
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
LEFT JOIN landings USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27' AND utm_source = 'gsearch'
QUALIFY utm_campaign = 'nonbrand'
