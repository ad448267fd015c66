SELECT
    strftime(s.created_at, '%U')::INT AS week_nr,
    min(created_at::DATE) AS first_day_of_week,
    min(created_at::DATE) FILTER (s.created_at < DATE '2012-11-27' AND utm_source = 'gsearch') AS week_start_date
FROM website_sessions s
GROUP BY ALL
