SELECT
    month(s.created_at) AS month_nr,
    count(*) AS sessions,
    count(utm_source) AS with_utm_source,
    count(utm_campaign) AS with_utm_campaign,
    count(http_referer) AS with_http_referer,
    count(user_id) AS with_user_id
FROM website_sessions s
GROUP BY ALL
