WITH shown AS (
    SELECT website_session_id, website_pageview_id, pageview_url AS page
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2') AND created_at < DATE '2012-11-27'
),
records AS (
    SELECT
        page,
        price_usd,
        s.created_at::DATE BETWEEN '2012-09-10' AND '2012-11-10' AS tested,
        s.created_at >= DATE '2012-10-27' AS recent
    FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
    LEFT JOIN shown USING (website_session_id)
    WHERE s.created_at < DATE '2012-11-27'
)
SELECT
    sum(price_usd) FILTER (tested AND page = '/billing') / count(*) FILTER (tested AND page = '/billing')
        AS revenue_per_billing1,
    sum(price_usd) FILTER (tested AND page = '/billing-2') / count(*) FILTER (tested AND page = '/billing-2')
        AS revenue_per_billing2,
    revenue_per_billing2 - revenue_per_billing1 AS lift,
    count(page) FILTER (recent) AS recent_billing_views,
    count(*) FILTER (recent AND page = '/billing-2') AS recent_billing2_views,
    lift * recent_billing_views AS monthly_impact,
    lift * recent_billing2_views AS monthly_impact_billing2
FROM records
