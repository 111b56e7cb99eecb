WITH steps AS (
    SELECT action_day, page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_ts, page_id) AS next_page
    FROM typed_actions
    WHERE session_id IS NOT NULL AND action_ts IS NOT NULL
),
daily AS (
    SELECT action_day, page_id AS from_page, page_id + 1 AS to_page,
        count(*) FILTER (next_page = page_id + 1) AS transitions, count(*) AS visits
    FROM steps
    WHERE page_id BETWEEN 1 AND 6
    GROUP BY action_day, page_id
),
compared AS (
    SELECT *, sum(transitions) OVER earlier AS past_transitions, sum(visits) OVER earlier AS past_visits
    FROM daily
    WINDOW earlier AS (
        PARTITION BY from_page ORDER BY action_day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT action_day, from_page, to_page, transitions, visits, transitions / visits AS rate,
    past_transitions / past_visits AS baseline_rate,
    (rate - baseline_rate) / nullif(sqrt(pooled * (1 - pooled) * (1 / visits + 1 / past_visits)), 0) AS z_score,
    coalesce(z_score <= -3, false) AS is_drop
FROM (SELECT *, (transitions + past_transitions) / (visits + past_visits) AS pooled FROM compared)
