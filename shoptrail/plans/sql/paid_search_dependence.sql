WITH spending AS (
    SELECT website_session_id, count(*) AS bought, sum(price_usd) AS spent FROM web_orders GROUP BY ALL
)
SELECT
    date_trunc('month', s.created_at)::DATE AS month_start,
    count(*) FILTER (utm_source = 'gsearch') / count(*) AS gsearch_session_share,
    coalesce(sum(spent) FILTER (utm_source = 'gsearch'), 0) / nullif(sum(spent), 0) AS gsearch_revenue_share,
    count(utm_source) FILTER (utm_campaign = 'nonbrand') AS nonbrand_sessions,
    count(utm_source) FILTER (utm_campaign = 'brand') / nullif(nonbrand_sessions, 0) AS brand_ratio,
    count(http_referer) FILTER (utm_source IS NULL) / nullif(nonbrand_sessions, 0) AS organic_ratio,
    count(*) FILTER (utm_source IS NULL AND http_referer IS NULL) / nullif(nonbrand_sessions, 0) AS direct_ratio
FROM website_sessions s LEFT JOIN spending USING (website_session_id)
WHERE s.created_at < DATE '2012-11-27'
GROUP BY month_start
