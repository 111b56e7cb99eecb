SELECT path, count(*) AS occurrences, count(DISTINCT session_id) AS sessions,
    row_number() OVER (ORDER BY occurrences DESC, path)::INT AS rank
FROM (
    SELECT session_id,
        page_id || '-' || next_page || '-' || lead(page_id, 2) OVER session || '-' || lead(page_id, 3) OVER session
            AS path
    FROM session_steps
    WINDOW session AS (PARTITION BY session_id ORDER BY step)
)
WHERE path IS NOT NULL
GROUP BY path
QUALIFY rank <= 100
