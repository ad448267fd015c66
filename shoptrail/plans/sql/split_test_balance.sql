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
seen AS (
    SELECT website_session_id, list(DISTINCT pageview_url) AS urls FROM website_pageviews GROUP BY ALL
)
SELECT
    test_name,
    device_type,
    count(*) FILTER (NOT variant) AS control_sessions,
    count(*) FILTER (variant) AS variant_sessions,
    count(*) FILTER (list_has_all(urls, pages)) AS mixed_sessions,
    pow(control_sessions - variant_sessions, 2) / count(*) AS chi_square,
    chi_square > 10.828 AS uneven
FROM arms JOIN seen USING (website_session_id)
GROUP BY test_name, device_type
