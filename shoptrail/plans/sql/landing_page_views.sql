SELECT * FROM website_pageviews WHERE pageview_url IN ('/home', '/lander-1')
