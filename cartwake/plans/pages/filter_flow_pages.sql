SELECT * FROM user_visit_action WHERE date BETWEEN '2025-03-04' AND '2025-03-29' AND page_id BETWEEN 1 AND 7
