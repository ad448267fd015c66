WITH views AS (
    SELECT
        website_pageview_id AS id,
        website_session_id,
        s.created_at IS NULL AS orphan,
        v.created_at < s.created_at AS early,
        id > min(website_pageview_id) OVER (PARTITION BY website_session_id, v.created_at, pageview_url) AS repeated,
        v.created_at < first(v.created_at) OVER (PARTITION BY website_session_id ORDER BY website_pageview_id)
            AS before_landing
    FROM website_pageviews v LEFT JOIN website_sessions s USING (website_session_id)
),
orders AS (
    SELECT
        order_id AS id,
        website_session_id NOT IN (SELECT website_session_id FROM website_sessions) AS orphan,
        id > min(order_id) OVER (PARTITION BY website_session_id, items_purchased, price_usd, cogs_usd, created_at)
            AS repeated,
        website_session_id NOT IN (
            SELECT website_session_id FROM website_pageviews WHERE pageview_url IN ('/billing', '/billing-2')
        ) AS unbilled
    FROM web_orders
),
sessions AS (
    SELECT
        website_session_id AS id,
        id NOT IN (SELECT website_session_id FROM website_pageviews) AS unviewed,
        id IN (SELECT website_session_id FROM web_orders GROUP BY 1 HAVING count(*) > 1) AS reordered,
        id IN (SELECT website_session_id FROM views WHERE before_landing) AS shuffled
    FROM website_sessions
)
SELECT 'view_without_session' AS check_name, count(*) AS checked,
    count(*) FILTER (orphan) AS violations, min(id) FILTER (orphan) AS lowest_id FROM views
UNION ALL
SELECT 'view_before_session' AS check_name, count(*) AS checked,
    count(*) FILTER (early) AS violations, min(id) FILTER (early) AS lowest_id FROM views
UNION ALL
SELECT 'repeated_view' AS check_name, count(*) AS checked,
    count(*) FILTER (repeated) AS violations, min(id) FILTER (repeated) AS lowest_id FROM views
UNION ALL
SELECT 'order_without_session' AS check_name, count(*) AS checked,
    count(*) FILTER (orphan) AS violations, min(id) FILTER (orphan) AS lowest_id FROM orders
UNION ALL
SELECT 'repeated_order' AS check_name, count(*) AS checked,
    count(*) FILTER (repeated) AS violations, min(id) FILTER (repeated) AS lowest_id FROM orders
UNION ALL
SELECT 'order_without_billing_view' AS check_name, count(*) AS checked,
    count(*) FILTER (unbilled) AS violations, min(id) FILTER (unbilled) AS lowest_id FROM orders
UNION ALL
SELECT 'session_without_view' AS check_name, count(*) AS checked,
    count(*) FILTER (unviewed) AS violations, min(id) FILTER (unviewed) AS lowest_id FROM sessions
UNION ALL
SELECT 'session_with_many_orders' AS check_name, count(*) AS checked,
    count(*) FILTER (reordered) AS violations, min(id) FILTER (reordered) AS lowest_id FROM sessions
UNION ALL
SELECT 'landing_not_earliest' AS check_name, count(*) AS checked,
    count(*) FILTER (shuffled) AS violations, min(id) FILTER (shuffled) AS lowest_id FROM sessions
