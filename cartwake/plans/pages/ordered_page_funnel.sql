WITH RECURSIVE reached AS (
    SELECT session_id, 1::BIGINT AS page, min(step) AS at_step FROM session_steps WHERE page_id = 1 GROUP BY ALL
    UNION ALL
    SELECT session_id, page_id, min(step)
    FROM reached JOIN session_steps USING (session_id)
    WHERE page < 7 AND page_id = page + 1 AND step > at_step
    GROUP BY ALL
)
SELECT page::INT AS step, page AS page_id, count(session_id) AS sessions,
    sessions / nullif(lag(sessions) OVER (ORDER BY page), 0) AS step_rate,
    sessions / nullif(first_value(sessions) OVER (ORDER BY page), 0) AS overall_rate
FROM range(1, 8) AS flow(page) LEFT JOIN reached USING (page)
GROUP BY page
