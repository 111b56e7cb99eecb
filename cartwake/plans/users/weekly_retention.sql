WITH weeks AS (SELECT DISTINCT user_id, date_trunc('week', action_day)::DATE AS week FROM timed_actions),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM weeks
    GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, cohort_users, count(*) AS active_users,
    active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id)
GROUP BY cohort_week, weeks_later, cohort_users
