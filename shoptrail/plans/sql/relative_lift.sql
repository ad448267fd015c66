WITH earlier AS (
    SELECT count(order_id) / nullif(count(DISTINCT website_session_id), 0) * 100 AS rate,
        sum(price_usd) / count(DISTINCT website_session_id) AS earning
    FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
    WHERE s.created_at < DATE '2012-11-27' AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
        AND s.created_at < TIMESTAMP '2012-06-19'
),
later AS (
    SELECT count(order_id) / nullif(count(DISTINCT website_session_id), 0) * 100 AS rate,
        sum(price_usd) / count(DISTINCT website_session_id) AS earning
    FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
    WHERE s.created_at < DATE '2012-11-27' AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
        AND s.created_at > TIMESTAMP '2012-07-29'
),
metrics (metric, before_value, after_value) AS (
    SELECT 'cvr_rate_in_percentage', (SELECT rate FROM earlier), (SELECT rate FROM later)
    UNION ALL
    SELECT 'avg_revenue_per_session', (SELECT earning FROM earlier), (SELECT earning FROM later)
)
SELECT *, after_value / nullif(before_value, 0) - 1 AS lift FROM metrics
