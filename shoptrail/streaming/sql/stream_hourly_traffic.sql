SELECT
    date_trunc('hour', created_at) AS hour_start,
    coalesce(utm_source, if(http_referer IS NULL, 'direct', 'organic')) AS channel,
    count(*) AS sessions,
    count(*) FILTER (device_type = 'mobile') AS mobile_sessions,
    count(DISTINCT user_id) AS visitors
FROM website_sessions
GROUP BY ALL
