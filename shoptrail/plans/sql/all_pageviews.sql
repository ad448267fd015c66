SELECT * FROM website_pageviews
