SELECT * FROM report_categories WHERE rank <= 10
