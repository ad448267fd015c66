SELECT
    month(created_at) AS month_nr,
    count(DISTINCT website_session_id) AS sessions,
    count(DISTINCT pageview_url) AS pages
FROM website_pageviews
GROUP BY ALL
