SELECT utm_source, month(s.created_at) AS month_nr, count(*) AS sessions FROM website_sessions s GROUP BY ALL
