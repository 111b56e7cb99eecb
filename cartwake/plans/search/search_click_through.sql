SELECT keyword, count(*) AS searches, count(wait) AS answered, count(wait) / count(*) AS click_through,
    avg(wait) AS avg_wait_seconds
FROM (
    SELECT keyword, (
        SELECT min(date_diff('second', search.action_ts, click.action_ts))
        FROM session_actions click
        WHERE click.kind = 'click' AND click.session_id = search.session_id
            AND date_diff('second', search.action_ts, click.action_ts) BETWEEN 1 AND 60
    ) AS wait
    FROM searches search
    WHERE session_id IS NOT NULL
)
GROUP BY keyword
