WITH thresholds AS (SELECT unnest([5, 10, 20, 50, 100, 101, 200]) AS threshold),
replayed AS (
    SELECT *, min(batch) FILTER (running >= threshold) OVER (PARTITION BY threshold, user_id) AS ban_batch
    FROM (SELECT *, count(*) OVER (PARTITION BY event_day, ad_id, user_id ORDER BY batch) AS running FROM ad_clicks),
        thresholds
)
SELECT threshold, count(DISTINCT user_id) FILTER (ban_batch IS NOT NULL) AS banned_users,
    count(*) FILTER (batch > ban_batch) AS dropped_clicks, count(batch) - dropped_clicks AS accepted_clicks
FROM thresholds LEFT JOIN replayed USING (threshold)
GROUP BY threshold
