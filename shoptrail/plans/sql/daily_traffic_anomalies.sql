WITH days AS (
    SELECT
        coalesce(utm_source, if(http_referer IS NULL, 'direct', 'organic')) AS channel,
        created_at::DATE AS session_date,
        count(*) AS sessions
    FROM website_sessions
    GROUP BY ALL
),
calendar AS (
    SELECT
        channel,
        unnest(generate_series(
            (SELECT min(session_date) FROM days), (SELECT max(session_date) FROM days), INTERVAL 1 DAY
        ))::DATE AS session_date
    FROM (SELECT DISTINCT channel FROM days)
),
filled AS (
    SELECT channel, session_date, coalesce(sessions, 0) AS sessions
    FROM calendar LEFT JOIN days USING (channel, session_date)
),
compared AS (
    SELECT d.*, median(p.sessions) AS baseline
    FROM filled d JOIN filled p ON p.channel = d.channel AND d.session_date - p.session_date IN (7, 14, 21, 28)
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT *, CASE WHEN sessions >= 2 * baseline THEN 'spike' WHEN sessions <= baseline / 2 THEN 'drop' END AS kind
FROM compared
WHERE kind IS NOT NULL AND pow(sessions - baseline, 2) > 9 * greatest(baseline, 1)
