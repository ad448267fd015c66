WITH shown AS (
    SELECT website_session_id, website_pageview_id, pageview_url AS page
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2') AND created_at < DATE '2012-11-27'
),
weeks AS (
    SELECT
        strftime(s.created_at, '%U')::INT AS week_nr,
        sum(price_usd) FILTER (page = '/billing') AS earned1,
        count(*) FILTER (page = '/billing') AS views1,
        sum(price_usd) FILTER (page = '/billing-2') AS earned2,
        count(*) FILTER (page = '/billing-2') AS views2
    FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
    LEFT JOIN shown USING (website_session_id)
    WHERE s.created_at < DATE '2012-11-27'
    GROUP BY ALL
)
SELECT
    week_nr,
    (SELECT min(created_at::DATE) FROM website_sessions s WHERE strftime(s.created_at, '%U')::INT = week_nr)
        AS first_day_of_week,
    earned1 / views1 AS revenue_per_billing1_session,
    earned2 / views2 AS revenue_per_billing2_session,
    (earned1 + earned2) / (views1 + views2) AS revenue_per_billing_total
FROM weeks
ORDER BY week_nr
