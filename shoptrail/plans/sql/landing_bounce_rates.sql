WITH landings AS (
    SELECT DISTINCT ON (website_session_id) website_session_id, website_pageview_id AS view_id, pageview_url AS page
    FROM website_pageviews
    ORDER BY website_pageview_id
),
spending AS (
    SELECT website_session_id, count(*) AS bought, sum(price_usd) AS spent FROM web_orders GROUP BY ALL
),
sizes AS (
    SELECT website_session_id, count(*) AS views FROM website_pageviews GROUP BY ALL
)
SELECT
    page AS landing_page,
    device_type,
    count(*) AS sessions,
    avg((views = 1)::INT) AS bounce_rate,
    count(bought) / count(*) AS conversion_rate,
    avg(coalesce(spent, 0)) AS revenue_per_session
FROM website_sessions
JOIN landings USING (website_session_id)
JOIN sizes USING (website_session_id)
LEFT JOIN spending USING (website_session_id)
GROUP BY ALL
