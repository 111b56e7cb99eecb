SELECT page_id, count(*) AS samples, (sum(dwell_ms) // count(*))::BIGINT AS avg_dwell_ms
FROM (
    SELECT page_id,
        epoch_ms(lead(action_ts) OVER (PARTITION BY session_id ORDER BY action_ts, page_id))
            - epoch_ms(action_ts) AS dwell_ms
    FROM report_actions
    WHERE session_id IS NOT NULL AND action_ts IS NOT NULL
)
WHERE dwell_ms IS NOT NULL
GROUP BY page_id
