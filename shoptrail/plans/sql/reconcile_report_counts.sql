WITH shown AS (
    SELECT website_session_id, website_pageview_id, pageview_url AS page
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2') AND created_at < DATE '2012-11-27'
),
by_order AS (
    SELECT
        month(s.created_at) AS month_nr,
        count(DISTINCT website_session_id) AS sessions,
        count(*) AS reported_sessions,
        coalesce(sum(price_usd), 0) AS revenue
    FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
    WHERE s.created_at < DATE '2012-11-27'
    GROUP BY ALL
),
by_record AS (
    SELECT
        month(s.created_at) AS month_nr,
        count(DISTINCT website_session_id) FILTER (page IS NOT NULL) AS billing_sessions,
        count(page) AS reported_billing_sessions,
        coalesce(sum(price_usd), 0) AS reported_revenue
    FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
    LEFT JOIN shown USING (website_session_id)
    WHERE s.created_at < DATE '2012-11-27'
    GROUP BY ALL
)
SELECT month_nr, sessions, reported_sessions, billing_sessions, reported_billing_sessions, revenue, reported_revenue
FROM by_order JOIN by_record USING (month_nr)
