WITH shown AS (
    SELECT website_session_id, website_pageview_id, pageview_url AS page
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2') AND created_at < DATE '2012-11-27'
)
SELECT
    month(s.created_at) AS month_nr,
    count(*) FILTER (page = '/billing') AS number_of_billing1_sessions,
    count(*) FILTER (page = '/billing-2') AS number_of_billing2_sessions,
    count(page) AS number_of_total_billing_sessions
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
LEFT JOIN shown USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27'
GROUP BY ALL
