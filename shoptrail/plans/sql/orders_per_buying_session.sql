SELECT orders, count(*) AS sessions
FROM (SELECT count(*) AS orders FROM web_orders GROUP BY website_session_id)
GROUP BY ALL
