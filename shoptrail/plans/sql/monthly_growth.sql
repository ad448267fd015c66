WITH months AS (
    SELECT
        date_trunc('month', s.created_at)::DATE AS month_start,
        count(DISTINCT website_session_id) AS sessions,
        count(order_id) AS orders,
        coalesce(sum(price_usd), 0) AS revenue
    FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
    GROUP BY ALL
)
SELECT
    m.*,
    m.sessions / prior.sessions - 1 AS session_growth,
    m.revenue / nullif(prior.revenue, 0) - 1 AS revenue_growth,
    m.sessions / last_year.sessions - 1 AS session_growth_yearly,
    sum(m.revenue) OVER (ORDER BY m.month_start) AS revenue_to_date
FROM months m
LEFT JOIN months prior ON prior.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months last_year ON last_year.month_start = m.month_start - INTERVAL 1 YEAR
