SELECT click_category_id::VARCHAR AS category_id, session_id, count(*) AS click_count,
    row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id)::INT AS rank
FROM typed_actions
WHERE kind = 'click' AND session_id IS NOT NULL
GROUP BY category_id, session_id
QUALIFY rank <= 10
