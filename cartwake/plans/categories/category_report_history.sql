-- This is the history of a new database. The job puts a new task_id in front of these columns on every run.
SELECT * EXCLUDE (rank) FROM report_categories WHERE rank <= 10
