WITH days AS (
    SELECT
        coalesce(utm_source, if(http_referer IS NULL, 'direct', 'organic')) AS channel,
        s.created_at::DATE AS session_date,
        count(DISTINCT website_session_id) AS sessions,
        count(order_id) AS orders
    FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
    GROUP BY ALL
)
SELECT
    d.*,
    sum(p.orders) FILTER (d.session_date - p.session_date < 7)
        / sum(p.sessions) FILTER (d.session_date - p.session_date < 7) AS conversion_7d,
    sum(p.orders) / sum(p.sessions) AS conversion_28d
FROM days d JOIN days p ON p.channel = d.channel AND d.session_date - p.session_date BETWEEN 0 AND 27
GROUP BY ALL
