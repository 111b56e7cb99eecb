-- The job puts a new task_id in front of these columns on every run.
SELECT click_category_id::VARCHAR AS category_id, session_id, count(*) AS click_count,
    row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id)::INT AS rank
FROM report_actions
WHERE kind = 'click' AND session_id IS NOT NULL
    AND category_id IN (SELECT category_id FROM report_categories WHERE rank <= 10)
GROUP BY category_id, session_id
QUALIFY rank <= 10
