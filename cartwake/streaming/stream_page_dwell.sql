SELECT page_id, count(*) AS samples, sum(dwell_ms)::BIGINT AS total_dwell_ms, total_dwell_ms // samples AS avg_dwell_ms
FROM session_steps
WHERE dwell_ms IS NOT NULL
GROUP BY page_id
