WITH marked AS (
    SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) > 1800000, true) AS opens FROM ad_clicks
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS click_count,
    count(DISTINCT ad_id) AS distinct_ads
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ms) AS session FROM marked)
GROUP BY user_id, session
