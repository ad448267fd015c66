SELECT
    CASE
        WHEN s.created_at > TIMESTAMP '2012-07-29' THEN 'after_test'
        WHEN s.created_at >= TIMESTAMP '2012-06-19' THEN 'during_test'
        ELSE 'before_test'
    END AS when_created,
    count(*) AS sessions
FROM website_sessions s
GROUP BY ALL
ORDER BY when_created DESC
