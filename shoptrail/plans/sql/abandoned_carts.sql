WITH carts AS (
    SELECT
        website_session_id,
        CASE
            WHEN bool_or(pageview_url IN ('/billing', '/billing-2')) THEN 'billing'
            WHEN bool_or(pageview_url = '/shipping') THEN 'shipping'
            ELSE 'cart'
        END AS left_at
    FROM website_pageviews ANTI JOIN web_orders USING (website_session_id)
    GROUP BY website_session_id
    HAVING bool_or(pageview_url = '/cart')
),
purchases AS (
    SELECT user_id, s.created_at, order_id, price_usd FROM website_sessions s JOIN web_orders USING (website_session_id)
)
SELECT DISTINCT ON (website_session_id)
    website_session_id, s.user_id, s.created_at, left_at, order_id AS recovered_order_id, price_usd AS recovered_revenue
FROM website_sessions s JOIN carts USING (website_session_id)
LEFT JOIN purchases p
    ON p.user_id = s.user_id AND p.created_at > s.created_at AND p.created_at <= s.created_at + INTERVAL 168 HOUR
ORDER BY p.created_at, order_id
