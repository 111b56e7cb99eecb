SELECT session_id, min(action_ts) AS started_at, max(action_ts) AS ended_at,
    date_diff('second', started_at, ended_at) AS duration_seconds, arg_min(page_id, step) AS entry_page,
    arg_max(page_id, step) AS exit_page, count(*) AS actions, count(DISTINCT user_id) AS users,
    count(DISTINCT page_id) AS distinct_pages, count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
FROM session_steps
GROUP BY session_id
