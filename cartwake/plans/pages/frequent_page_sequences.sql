WITH RECURSIVE everyone AS (SELECT count(DISTINCT session_id) AS total FROM session_steps),
matches AS (
    SELECT session_id, page_id::VARCHAR AS page_sequence, 1 AS sequence_length, min(step) AS at_step, total
    FROM session_steps, everyone
    GROUP BY ALL
    UNION ALL
    SELECT session_id, page_sequence || '-' || page_id, sequence_length + 1, min(step), total
    FROM (FROM matches QUALIFY count(*) OVER (PARTITION BY page_sequence) * 20 >= total)
    JOIN session_steps USING (session_id)
    WHERE sequence_length < 4 AND step > at_step
    GROUP BY ALL
)
SELECT page_sequence, sequence_length, count(*) AS sessions, sessions / total AS support
FROM matches
WHERE sequence_length >= 2
GROUP BY page_sequence, sequence_length, total
HAVING sessions >= 3 AND sessions * 20 >= total
