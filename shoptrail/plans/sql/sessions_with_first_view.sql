SELECT DISTINCT ON (website_session_id) website_session_id, website_pageview_id, v.created_at, pageview_url
FROM website_sessions LEFT JOIN website_pageviews v USING (website_session_id)
ORDER BY website_pageview_id
