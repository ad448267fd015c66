SELECT website_session_id, s.created_at, website_pageview_id, pageview_url
FROM website_sessions s LEFT JOIN website_pageviews USING (website_session_id)
