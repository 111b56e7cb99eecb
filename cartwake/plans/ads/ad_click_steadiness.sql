WITH gaps AS (
    SELECT user_id, lead(ms) OVER (PARTITION BY user_id ORDER BY ms) - ms AS gap_ms FROM ad_clicks
),
histogram AS (SELECT user_id, (gap_ms + 500) // 1000 AS gap, count(*) AS times FROM gaps WHERE gap_ms > 0 GROUP BY ALL)
SELECT user_id, sum(times)::BIGINT AS gaps, first(gap ORDER BY times DESC, gap) AS usual_gap_seconds,
    max(times) / sum(times) AS steadiness, user_id IN (FROM ad_blacklist) AS listed
FROM histogram
GROUP BY user_id
HAVING sum(times) >= 20
