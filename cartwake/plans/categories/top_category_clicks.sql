SELECT * EXCLUDE (action_ts, action_day, kind)
FROM report_actions
WHERE kind = 'click' AND click_category_id::VARCHAR IN (SELECT category_id FROM report_categories WHERE rank <= 10)
