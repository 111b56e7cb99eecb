WITH items AS (SELECT * FROM category_items WHERE session_id IS NOT NULL AND action_ts IS NOT NULL),
clicked AS (SELECT session_id, category_id, min(action_ts) AS clicked_at FROM items WHERE kind = 'click' GROUP BY ALL),
ordered AS (
    SELECT session_id, category_id, min(action_ts) AS ordered_at
    FROM items JOIN clicked USING (session_id, category_id)
    WHERE kind = 'order' AND action_ts >= clicked_at
    GROUP BY ALL
),
paid AS (
    SELECT session_id, category_id, min(action_ts) AS paid_at
    FROM items JOIN ordered USING (session_id, category_id)
    WHERE kind = 'pay' AND action_ts >= ordered_at
    GROUP BY ALL
)
SELECT category_id::BIGINT AS click_category_id, count(*) AS click_sessions, count(ordered_at) AS order_sessions,
    count(paid_at) AS pay_sessions, order_sessions / click_sessions AS order_rate,
    pay_sessions / click_sessions AS pay_rate
FROM clicked LEFT JOIN ordered USING (session_id, category_id) LEFT JOIN paid USING (session_id, category_id)
GROUP BY category_id
