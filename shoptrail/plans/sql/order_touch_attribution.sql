WITH visits AS (
    SELECT *, coalesce(utm_source, if(http_referer IS NULL, 'direct', 'organic')) AS channel FROM website_sessions
),
purchases AS (
    SELECT order_id, price_usd, visits.* FROM web_orders JOIN visits USING (website_session_id)
),
touches AS (
    SELECT order_id, price_usd, channel, created_at, website_session_id, true AS is_last FROM purchases
    UNION ALL
    SELECT order_id, price_usd, v.channel, v.created_at, v.website_session_id, false
    FROM purchases p JOIN visits v USING (user_id)
    WHERE v.created_at < p.created_at AND v.created_at >= p.created_at - INTERVAL 720 HOUR
),
credited AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY order_id ORDER BY created_at, website_session_id) = 1 AS is_first,
        price_usd / count(*) OVER (PARTITION BY order_id) AS portion
    FROM touches
)
SELECT
    channel,
    sum(if(is_first, price_usd, 0)) AS first_touch_revenue,
    sum(if(is_last, price_usd, 0)) AS last_touch_revenue,
    sum(portion) AS linear_revenue
FROM credited
GROUP BY ALL
