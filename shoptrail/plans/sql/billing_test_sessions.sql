WITH shown AS (
    SELECT website_session_id, website_pageview_id, pageview_url AS page
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2') AND created_at < DATE '2012-11-27'
)
SELECT
    month(s.created_at) AS month_nr,
    strftime(s.created_at, '%U')::INT AS week_nr,
    s.created_at,
    if(s.created_at >= DATE '2012-09-10', 'after_test', 'before_test') AS when_billed,
    website_session_id, order_id, price_usd,
    page AS billing_page_version,
    if(page = '/billing', 1, NULL) AS billing_v1,
    if(page = '/billing-2', 1, NULL) AS billing_v2,
    if(page = '/billing', price_usd, NULL) AS billing_1_revenue,
    if(page = '/billing-2', price_usd, NULL) AS billing_2_revenue
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
LEFT JOIN shown USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27'
