SELECT website_session_id, created_at::DATE AS session_date FROM website_sessions
