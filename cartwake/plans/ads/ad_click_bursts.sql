SELECT user_id, max(burst) AS peak_clicks, first(event_time ORDER BY burst DESC, ms) AS peak_start,
    count(*) AS click_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY ms RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS burst
    FROM ad_clicks
)
GROUP BY user_id
