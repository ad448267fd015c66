SELECT
    website_session_id,
    CASE
        WHEN s.created_at > TIMESTAMP '2012-07-29' THEN 'after_test'
        WHEN s.created_at >= TIMESTAMP '2012-06-19' THEN 'during_test'
        ELSE 'before_test'
    END AS when_created,
    if(s.created_at >= DATE '2012-09-10', 'after_test', 'before_test') AS when_billed
FROM website_sessions s
