SELECT pageview_url, website_session_id
FROM website_pageviews
WHERE pageview_url IN ('/billing', '/billing-2') AND created_at < DATE '2012-11-27'
