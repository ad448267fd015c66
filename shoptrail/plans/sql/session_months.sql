SELECT website_session_id, month(s.created_at) AS month_nr FROM website_sessions s
