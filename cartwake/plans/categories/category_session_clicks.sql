SELECT click_category_id::VARCHAR AS category_id, session_id, count(*) AS click_count
FROM typed_actions
WHERE kind = 'click' AND session_id IS NOT NULL
GROUP BY ALL
