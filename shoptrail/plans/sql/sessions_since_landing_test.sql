SELECT * FROM website_sessions s WHERE s.created_at >= DATE '2012-07-29' AND s.created_at < DATE '2012-11-27'
