WITH orders AS (
    SELECT row_number() OVER () AS order_number, user_id::VARCHAR AS user_id, epoch_ms(action_ts) AS order_ms
    FROM timed_actions
    WHERE kind = 'order'
),
credited AS (
    SELECT ad_id, user_id, order_ms - ms AS lag_ms
    FROM orders JOIN ad_clicks USING (user_id)
    WHERE lag_ms BETWEEN 0 AND 86400000
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY ms DESC, ad_id) = 1
)
SELECT ad_id, click_count, count(lag_ms) AS order_count, count(DISTINCT user_id) AS buyers,
    avg(lag_ms) / 1000 AS avg_lag_seconds
FROM (SELECT ad_id, count(*) AS click_count FROM ad_clicks GROUP BY ad_id) LEFT JOIN credited USING (ad_id)
GROUP BY ad_id, click_count
