WITH kept AS (
    SELECT *
    FROM user_visit_action
    JOIN conditions ON (start_date IS NULL OR date >= start_date) AND (end_date IS NULL OR date <= end_date)
),
pairs AS (
    SELECT condition_name, flow, page_id AS from_page,
        lead(page_id) OVER (PARTITION BY condition_name, session_id ORDER BY action_time, page_id) AS to_page
    FROM kept
    WHERE session_id IS NOT NULL AND action_time IS NOT NULL
),
visited AS (SELECT condition_name, page_id AS from_page, count(*) AS visits FROM kept GROUP BY ALL)
SELECT condition_name, from_page, to_page, count(*) AS transitions, visits, transitions / visits AS rate
FROM pairs JOIN visited USING (condition_name, from_page)
WHERE contains(',' || array_to_string(flow, ',') || ',', ',' || from_page || ',' || to_page || ',')
GROUP BY condition_name, from_page, to_page, visits
