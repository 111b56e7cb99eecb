SELECT action_day, count(*) AS actions, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (action_day = first_day) AS new_users,
    count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count,
    count(DISTINCT user_id) FILTER (kind = 'pay') AS paying_users
FROM (SELECT *, min(action_day) OVER (PARTITION BY user_id) AS first_day FROM timed_actions)
GROUP BY action_day
