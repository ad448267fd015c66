WITH cut AS (
    SELECT
        *,
        regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){7}') AS well_formed,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS f
    FROM session_export_lines
),
judged AS (
    SELECT
        *,
        CASE
            WHEN raw_line = '' THEN 'blank'
            WHEN NOT well_formed THEN 'bad_shape'
            WHEN f[1] = 'website_session_id' THEN 'header'
            WHEN NOT regexp_full_match(coalesce(f[1], ''), '[0-9]{1,18}') THEN 'bad_id'
            WHEN f[2] IS NULL OR length(f[2]) <> 19 OR f[2] < '0001'
                OR strftime(try_cast(f[2] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f[2] THEN 'bad_time'
            WHEN NOT regexp_full_match(f[7], '[0-9]{1,18}') THEN 'bad_user'
        END AS fault,
        try_cast(f[1] AS BIGINT) AS session_id
    FROM cut
)
SELECT
    session_id AS website_session_id,
    try_cast(f[2] AS TIMESTAMP) AS created_at,
    f[3] AS utm_source,
    f[4] AS utm_campaign,
    f[5] AS device_type,
    f[6] AS http_referer,
    try_cast(f[7] AS BIGINT) AS user_id,
    line_id
FROM judged
WHERE fault IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY session_id)
