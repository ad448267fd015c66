SELECT
    strftime(s.created_at, '%U')::INT AS week_nr,
    website_session_id,
    min(created_at::DATE) OVER (PARTITION BY week_nr) AS first_day_of_week
FROM website_sessions s
