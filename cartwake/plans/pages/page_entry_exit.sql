SELECT page_id, count(*) AS visits, count(DISTINCT session_id) AS sessions, count(*) FILTER (step = 1) AS entries,
    count(*) FILTER (next_page IS NULL) AS exits, count(*) FILTER (step = 1 AND next_page IS NULL) AS bounces,
    exits / visits AS exit_rate, bounces / nullif(entries, 0) AS bounce_rate
FROM session_steps
GROUP BY page_id
