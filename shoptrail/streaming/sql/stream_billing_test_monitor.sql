WITH spending AS (
    SELECT website_session_id, count(*) AS bought, sum(price_usd) AS spent FROM web_orders GROUP BY ALL
),
exposures AS (
    SELECT website_session_id, pageview_url, count(*) AS seen
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2')
    GROUP BY ALL
)
SELECT
    pageview_url AS billing_page_version,
    device_type,
    sum(seen)::BIGINT AS views,
    count(*) AS sessions,
    coalesce(sum(bought), 0)::BIGINT AS orders,
    coalesce(sum(spent), 0) AS revenue,
    revenue / sessions AS revenue_per_session
FROM website_sessions s JOIN exposures USING (website_session_id) LEFT JOIN spending USING (website_session_id)
WHERE s.created_at::DATE BETWEEN '2012-09-10' AND '2012-11-10'
GROUP BY pageview_url, device_type
