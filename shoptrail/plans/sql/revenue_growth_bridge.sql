WITH cells AS (
    SELECT
        date_trunc('month', s.created_at)::DATE AS month_start,
        coalesce(utm_source, if(http_referer IS NULL, 'direct', 'organic')) AS channel,
        device_type,
        count(DISTINCT website_session_id) AS s,
        count(order_id) AS o,
        coalesce(sum(price_usd), 0) AS r
    FROM website_sessions s LEFT JOIN web_orders USING (website_session_id)
    GROUP BY ALL
),
months AS (SELECT month_start, sum(s) AS total FROM cells GROUP BY ALL),
compared AS (
    SELECT
        later.month_start,
        channel,
        device_type,
        later.total / earlier.total AS growth,
        coalesce(sum(s) FILTER (c.month_start = earlier.month_start), 0) AS s0,
        coalesce(sum(o) FILTER (c.month_start = earlier.month_start), 0) AS o0,
        coalesce(sum(r) FILTER (c.month_start = earlier.month_start), 0) AS r0,
        coalesce(sum(s) FILTER (c.month_start = later.month_start), 0) AS s1,
        coalesce(sum(o) FILTER (c.month_start = later.month_start), 0) AS o1,
        coalesce(sum(r) FILTER (c.month_start = later.month_start), 0) AS r1
    FROM months later
    JOIN months earlier ON earlier.month_start = later.month_start - INTERVAL 1 MONTH
    JOIN cells c ON c.month_start IN (earlier.month_start, later.month_start)
    GROUP BY ALL
),
effects AS (
    SELECT
        month_start,
        channel,
        device_type,
        r1 - r0 AS revenue_change,
        if(o0 = 0, 0, r0 * (growth - 1)) AS volume_effect,
        if(o0 = 0, 0, r0 * (s1 / s0 - growth)) AS mix_effect,
        if(o0 = 0, 0, r0 * (o1 / o0 - s1 / s0)) AS conversion_effect,
        if(o0 = 0, 0, r1 - r0 * (o1 / o0)) AS order_value_effect,
        if(o0 = 0, r1, 0)::DOUBLE AS new_effect
    FROM compared
)
SELECT
    month_start, channel, device_type, revenue_change,
    if(abs(COLUMNS('.*_effect')) < 0.000001, 0, COLUMNS('.*_effect'))
FROM effects
