SELECT
    utm_source,
    count(*) FILTER (device_type = 'mobile') AS mobile_sessions,
    count(*) FILTER (device_type = 'desktop') AS desktop_sessions
FROM website_sessions
GROUP BY ALL
