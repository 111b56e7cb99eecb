WITH RECURSIVE slots AS (SELECT DISTINCT ad_id, area, city, ms // 1000 AS second, user_id FROM ad_clicks),
links AS (
    SELECT a.user_id AS one, b.user_id AS other
    FROM slots a JOIN slots b USING (ad_id, area, city, second)
    WHERE one <> other
    GROUP BY one, other
    HAVING count(*) >= 3
),
reachable AS (
    SELECT DISTINCT one AS user_id, one FROM links
    UNION
    SELECT user_id, other FROM reachable JOIN links USING (one)
)
SELECT user_id, min(one) AS ring_id, count(*) AS ring_size,
    count(*) FILTER (one IN (FROM ad_blacklist)) AS listed_members
FROM reachable
GROUP BY user_id
