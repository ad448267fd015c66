WITH records AS (
    SELECT
        *,
        date_trunc('month', s.created_at)::DATE AS month_start,
        coalesce(utm_source, if(http_referer IS NULL, 'direct', 'organic')) AS channel
    FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
)
SELECT
    grouping(month_start, channel, utm_campaign, device_type) AS rolled_up,
    month_start, channel, utm_campaign, device_type,
    count(DISTINCT website_session_id) AS sessions,
    count(DISTINCT user_id) AS visitors,
    count(order_id) AS orders,
    coalesce(sum(price_usd), 0) AS revenue,
    orders / sessions AS conversion_rate
FROM records
GROUP BY CUBE (month_start, channel, utm_campaign, device_type)
HAVING sessions > 0
