SELECT * FROM daily_categories
