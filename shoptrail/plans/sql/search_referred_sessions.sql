SELECT * FROM website_sessions WHERE regexp_matches(http_referer, 'gsearch|bsearch')
