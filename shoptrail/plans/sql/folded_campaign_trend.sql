SELECT
    nullif(lower(trim(utm_source, ' ')), '') AS source,
    nullif(lower(trim(utm_campaign, ' ')), '') AS campaign,
    month(s.created_at) AS month,
    count(DISTINCT website_session_id) AS number_of_sessions,
    count(order_id) AS number_of_orders
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27'
GROUP BY ALL
