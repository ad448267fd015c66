SELECT
    s.created_at::DATE AS session_date,
    utm_source, utm_campaign, device_type,
    count(DISTINCT website_session_id) AS sessions,
    count(DISTINCT o.website_session_id) AS converted_sessions,
    count(order_id) AS orders,
    coalesce(sum(items_purchased), 0)::BIGINT AS units,
    coalesce(sum(price_usd), 0) AS revenue,
    coalesce(sum(cogs_usd), 0) AS cogs
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
GROUP BY ALL
