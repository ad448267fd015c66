SELECT strftime(s.created_at, '%U')::INT AS week_nr, count(*) AS sessions
FROM website_sessions s
GROUP BY ALL
ORDER BY week_nr
