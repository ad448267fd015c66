SELECT website_session_id, order_id, website_pageview_id, pageview_url
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
LEFT JOIN website_pageviews USING (website_session_id)
