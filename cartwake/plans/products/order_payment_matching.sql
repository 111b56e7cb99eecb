SELECT *, date_diff('second', ordered_at, paid_at) AS wait_seconds
FROM (
    SELECT user_id, session_id, order_product_ids, action_ts AS ordered_at, (
        SELECT min(payment.action_ts)
        FROM timed_actions payment
        WHERE payment.kind = 'pay' AND payment.user_id = placed.user_id
            AND payment.pay_product_ids = placed.order_product_ids
            AND date_diff('second', placed.action_ts, payment.action_ts) BETWEEN 0 AND 1800
    ) AS paid_at
    FROM timed_actions placed
    WHERE kind = 'order'
)
