WITH collapsed AS (
    SELECT * FROM website_pageviews
    WHERE pageview_url IS NOT NULL
    QUALIFY pageview_url IS DISTINCT FROM
        lag(pageview_url) OVER (PARTITION BY website_session_id ORDER BY website_pageview_id)
),
paths AS (
    SELECT
        website_session_id IN (SELECT website_session_id FROM web_orders) AS converted,
        string_agg(pageview_url, ' > ' ORDER BY website_pageview_id) AS path
    FROM collapsed
    GROUP BY website_session_id
)
SELECT
    converted,
    row_number() OVER (PARTITION BY converted ORDER BY count(*) DESC, path) AS position,
    path,
    count(*) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY converted) AS share
FROM paths
GROUP BY converted, path
QUALIFY position <= 20
