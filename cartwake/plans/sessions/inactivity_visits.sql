WITH marked AS (
    SELECT *, coalesce(date_diff('second', lag(action_ts) OVER (PARTITION BY user_id ORDER BY action_ts), action_ts)
                       > 1800, true) AS opens
    FROM timed_actions
)
SELECT user_id, visit_number, min(action_ts) AS started_at, max(action_ts) AS ended_at, count(*) AS actions,
    count(DISTINCT session_id) AS session_ids
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY action_ts) AS visit_number FROM marked)
GROUP BY user_id, visit_number
