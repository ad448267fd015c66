SELECT
    month(s.created_at) AS month_nr,
    count(DISTINCT website_session_id) AS number_of_sessions,
    count(order_id) AS number_of_orders,
    number_of_orders / number_of_sessions * 100 AS percentage_cvr_rate
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27'
GROUP BY 1
