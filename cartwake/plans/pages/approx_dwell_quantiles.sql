SELECT page_id, len(gaps) AS samples, gaps[(samples * 50 + 99) // 100] AS p50_ms,
    gaps[(samples * 90 + 99) // 100] AS p90_ms, gaps[(samples * 99 + 99) // 100] AS p99_ms
FROM (
    SELECT page_id, list(dwell_ms ORDER BY dwell_ms) AS gaps FROM session_steps WHERE dwell_ms IS NOT NULL GROUP BY ALL
)
