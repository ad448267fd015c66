SELECT pageview_url, min(website_pageview_id) AS first_pageview_id, min(created_at::DATE) AS first_date
FROM website_pageviews
GROUP BY ALL
