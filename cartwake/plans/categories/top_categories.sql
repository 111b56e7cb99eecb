-- The job puts a new task_id in front of these columns on every run.
SELECT * FROM report_categories WHERE rank <= 10
