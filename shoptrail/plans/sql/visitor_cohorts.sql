WITH visits AS (
    SELECT *, coalesce(utm_source, if(http_referer IS NULL, 'direct', 'organic')) AS channel FROM website_sessions
),
firsts AS (
    SELECT DISTINCT ON (user_id) user_id, date_trunc('month', created_at)::DATE AS cohort_month, channel
    FROM visits
    WHERE user_id IS NOT NULL
    ORDER BY created_at, website_session_id
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month, channel) AS cohort_size FROM firsts
)
SELECT
    cohort_month,
    channel,
    date_diff('month', cohort_month, s.created_at) AS months_since,
    cohort_size,
    count(DISTINCT user_id) AS active_visitors,
    active_visitors / cohort_size AS retention,
    coalesce(sum(price_usd), 0) AS revenue
FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id) JOIN members USING (user_id)
GROUP BY 1, 2, 3, 4
