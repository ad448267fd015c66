SELECT
    month(s.created_at) AS month_nr,
    coalesce(utm_source, if(http_referer IS NULL, 'direct', 'organic')) AS channel,
    count(DISTINCT website_session_id) AS sessions,
    count(order_id) AS orders
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27'
GROUP BY ALL
