WITH measured AS (
    SELECT unnest(['steps', 'seconds']) AS measure,
        unnest([count(*), date_diff('second', min(action_ts), max(action_ts))]) AS value
    FROM session_actions
    GROUP BY session_id
),
bands AS (
    SELECT *, lead(lower_bound) OVER (PARTITION BY measure ORDER BY lower_bound) AS upper_bound
    FROM (
        SELECT 'steps' AS measure, unnest([1, 2, 4, 7, 10, 30, 60])::BIGINT AS lower_bound
        UNION ALL SELECT 'seconds', unnest([0, 1, 10, 30, 60, 180, 600, 1800])
    )
)
SELECT measure, lower_bound,
    count(value) FILTER (value >= lower_bound AND (upper_bound IS NULL OR value < upper_bound)) AS sessions,
    sessions / nullif(count(value), 0) AS share
FROM bands LEFT JOIN measured USING (measure)
GROUP BY measure, lower_bound
