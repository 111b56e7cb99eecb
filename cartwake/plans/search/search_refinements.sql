WITH steps AS (
    SELECT keyword, lead(keyword) OVER session AS next_keyword,
        date_diff('second', action_ts, lead(action_ts) OVER session) AS wait
    FROM (
        SELECT session_id, action_ts, keyword FROM searches WHERE session_id IS NOT NULL
        UNION ALL SELECT session_id, action_ts, NULL FROM session_actions WHERE kind = 'click'
    )
    WINDOW session AS (PARTITION BY session_id ORDER BY action_ts, keyword NULLS FIRST)
)
SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY refinements DESC, next_keyword)::INT AS rank
FROM (
    SELECT keyword, next_keyword, count(*) AS refinements
    FROM steps
    WHERE keyword <> next_keyword AND wait <= 60
    GROUP BY ALL
)
QUALIFY rank <= 3
