SELECT user_id, session_id, pay_product_ids, action_ts AS paid_at
FROM timed_actions payment
WHERE kind = 'pay' AND NOT EXISTS (
    FROM timed_actions placed
    WHERE placed.kind = 'order' AND placed.user_id = payment.user_id
        AND placed.order_product_ids = payment.pay_product_ids
        AND date_diff('second', placed.action_ts, payment.action_ts) BETWEEN 0 AND 1800
)
