WITH RECURSIVE presence AS (SELECT DISTINCT session_id, user_id FROM user_visit_action WHERE session_id <> ''),
links AS (SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM presence a JOIN presence b USING (session_id)),
reachable AS (
    SELECT DISTINCT user_id, user_id AS one FROM user_visit_action
    UNION
    SELECT user_id, other FROM reachable JOIN links USING (one)
)
SELECT user_id, min(one) AS group_id, count(*) AS group_size FROM reachable GROUP BY user_id
