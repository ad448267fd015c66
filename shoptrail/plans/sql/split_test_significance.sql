WITH landings AS (
    SELECT DISTINCT ON (website_session_id) website_session_id, website_pageview_id AS view_id, pageview_url AS page
    FROM website_pageviews
    ORDER BY website_pageview_id
),
first_billing AS (
    SELECT website_session_id, arg_min(pageview_url, website_pageview_id) AS page
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2')
    GROUP BY ALL
),
arms AS (
    SELECT 'landing' AS test_name, ['/home', '/lander-1'] AS pages, page = '/lander-1' AS variant, s.*
    FROM website_sessions s JOIN landings USING (website_session_id)
    WHERE s.created_at::DATE BETWEEN '2012-06-19' AND '2012-07-28'
        AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand' AND page IN ('/home', '/lander-1')
    UNION ALL
    SELECT 'billing', ['/billing', '/billing-2'], page = '/billing-2', s.*
    FROM website_sessions s JOIN first_billing USING (website_session_id)
    WHERE s.created_at::DATE BETWEEN '2012-09-10' AND '2012-11-10'
),
outcomes AS (
    SELECT *, (website_session_id IN (SELECT website_session_id FROM web_orders))::INT AS converted FROM arms
),
rates AS (
    SELECT
        test_name,
        count(*) FILTER (NOT variant) AS control_sessions,
        count(*) FILTER (variant) AS variant_sessions,
        avg(converted) FILTER (NOT variant) AS control_rate,
        avg(converted) FILTER (variant) AS variant_rate,
        nullif(avg(converted) * (1 - avg(converted)), 0) AS spread
    FROM (VALUES ('landing'), ('billing')) tests (test_name) LEFT JOIN outcomes USING (test_name)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (spread),
    (variant_rate - control_rate) / sqrt(spread * (1 / control_sessions + 1 / variant_sessions)) AS z_score,
    coalesce(abs(z_score) > 1.96, false) AS significant
FROM rates
