WITH first_billing AS (
    SELECT website_session_id, arg_min(pageview_url, website_pageview_id) AS page
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2')
    GROUP BY ALL
),
spending AS (
    SELECT website_session_id, count(*) AS bought, sum(price_usd) AS spent FROM web_orders GROUP BY ALL
),
arms AS (
    SELECT s.created_at::DATE AS began, page = '/billing-2' AS variant, coalesce(spent, 0) AS revenue
    FROM website_sessions s JOIN first_billing USING (website_session_id) LEFT JOIN spending USING (website_session_id)
    WHERE s.created_at::DATE BETWEEN '2012-09-10' AND '2012-11-10'
),
days AS (
    SELECT DATE '2012-09-10' + range::INT AS test_date FROM range(62)
)
SELECT
    test_date,
    count(*) FILTER (NOT variant) AS control_sessions,
    count(*) FILTER (variant) AS variant_sessions,
    avg(revenue) FILTER (variant) - avg(revenue) FILTER (NOT variant) AS lift,
    sqrt(
        var_samp(revenue) FILTER (variant) / variant_sessions
        + var_samp(revenue) FILTER (NOT variant) / control_sessions
    ) AS std_error
FROM days LEFT JOIN arms ON began <= test_date
GROUP BY test_date
