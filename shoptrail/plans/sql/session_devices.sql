SELECT
    website_session_id,
    if(device_type = 'mobile', 1, 0) AS mobile_session,
    if(device_type = 'desktop', 1, 0) AS desktop_session
FROM website_sessions
