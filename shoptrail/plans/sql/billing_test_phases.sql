WITH shown AS (
    SELECT website_session_id, website_pageview_id, pageview_url AS page
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2') AND created_at < DATE '2012-11-27'
)
SELECT
    if(s.created_at >= DATE '2012-09-10', 'after_test', 'before_test') AS when_billed,
    sum(price_usd) / nullif(count(page), 0) AS revenue_per_billing_page_sessions
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
LEFT JOIN shown USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27'
GROUP BY ALL
