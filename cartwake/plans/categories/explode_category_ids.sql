SELECT session_id, action_time, category_id, kind FROM category_items WHERE date BETWEEN '2025-03-04' AND '2025-03-29'
