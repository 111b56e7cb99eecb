WITH favourites AS (
    SELECT user_id, click_category_id AS favourite_category
    FROM timed_actions
    WHERE kind = 'click'
    GROUP BY user_id, click_category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) = 1
)
SELECT user_id, count(age) > 0 AS listed, count(DISTINCT action_day) AS active_days,
    count(*) FILTER (kind = 'click') AS click_count, count(*) FILTER (kind = 'pay') AS pay_count,
    (max(max(action_day)) OVER () - max(action_day))::INT AS recency_days, favourite_category,
    (rank() OVER (ORDER BY active_days) - 1) / count(*) OVER () AS frequency_percentile
FROM timed_actions FULL JOIN user_info USING (user_id) LEFT JOIN favourites USING (user_id)
GROUP BY user_id, favourite_category
