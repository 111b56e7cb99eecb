-- The job puts a new task_id in front of these columns on every run.
SELECT 'categories' AS report, category_id AS item, '' AS detail, click_count::DOUBLE AS value
FROM report_categories
WHERE rank <= 10
UNION ALL
SELECT 'sessions', click_category_id::VARCHAR AS clicked, session_id, count(*)
FROM report_actions
WHERE kind = 'click' AND session_id IS NOT NULL
    AND clicked IN (SELECT category_id FROM report_categories WHERE rank <= 10)
GROUP BY clicked, session_id
QUALIFY row_number() OVER (PARTITION BY clicked ORDER BY count(*) DESC, session_id) <= 10
UNION ALL
SELECT 'flow', from_page::VARCHAR, to_page::VARCHAR,
    count(*) / (SELECT count(*) FROM report_actions WHERE page_id = from_page)
FROM report_page_pairs
WHERE (from_page, to_page) IN ((1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7))
GROUP BY from_page, to_page
UNION ALL
SELECT 'dwell', page_id::VARCHAR, '', sum(dwell_ms) // count(*)
FROM (
    SELECT page_id,
        epoch_ms(lead(action_ts) OVER (PARTITION BY session_id ORDER BY action_ts, page_id))
            - epoch_ms(action_ts) AS dwell_ms
    FROM report_actions
    WHERE session_id IS NOT NULL AND action_ts IS NOT NULL
)
WHERE dwell_ms IS NOT NULL
GROUP BY page_id
