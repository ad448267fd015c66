SELECT website_session_id, strftime(s.created_at, '%U')::INT AS week_nr FROM website_sessions s
