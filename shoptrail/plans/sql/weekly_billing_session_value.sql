WITH shown AS (
    SELECT website_session_id, website_pageview_id, pageview_url AS page
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2') AND created_at < DATE '2012-11-27'
),
spending AS (
    SELECT website_session_id, count(*) AS bought, sum(price_usd) AS spent FROM web_orders GROUP BY ALL
),
first_shown AS (
    SELECT website_session_id, arg_min(page, website_pageview_id) AS page FROM shown GROUP BY ALL
)
SELECT
    s.created_at::DATE - dayofweek(s.created_at)::INT AS week_start,
    count(*) FILTER (page = '/billing') AS billing1_sessions,
    count(*) FILTER (page = '/billing-2') AS billing2_sessions,
    avg(coalesce(spent, 0)) FILTER (page = '/billing') AS revenue_per_billing1_session,
    avg(coalesce(spent, 0)) FILTER (page = '/billing-2') AS revenue_per_billing2_session,
    avg(coalesce(spent, 0)) AS revenue_per_billing_total
FROM website_sessions s JOIN first_shown USING (website_session_id) LEFT JOIN spending USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27'
GROUP BY ALL
