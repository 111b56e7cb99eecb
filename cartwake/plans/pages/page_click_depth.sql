WITH RECURSIVE pages AS (SELECT DISTINCT page_id FROM session_steps),
links AS (
    SELECT page_id, next_page
    FROM session_steps
    WHERE next_page <> page_id
    GROUP BY page_id, next_page
    QUALIFY count(*) * 100 >= sum(count(*)) OVER (PARTITION BY page_id)
),
walks AS (
    SELECT page_id, 0 AS depth, NULL::BIGINT AS via_page FROM pages WHERE page_id = 1
    UNION ALL
    SELECT next_page, depth + 1, min(page_id)
    FROM walks JOIN links USING (page_id)
    WHERE depth < (SELECT count(*) FROM pages)
    GROUP BY ALL
)
SELECT *
FROM pages LEFT JOIN walks USING (page_id)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY depth) = 1
