WITH ranked AS (
    SELECT action_day, click_category_id, count(*) AS click_count,
        click_count / sum(click_count) OVER (PARTITION BY action_day) AS click_share,
        row_number() OVER (PARTITION BY action_day ORDER BY click_count DESC, click_category_id)::INT AS rank
    FROM timed_actions
    WHERE kind = 'click'
    GROUP BY action_day, click_category_id
)
SELECT today.*, yesterday.rank AS previous_rank, yesterday.rank - today.rank AS rank_gain
FROM ranked today
LEFT JOIN ranked yesterday
    ON yesterday.click_category_id = today.click_category_id AND yesterday.action_day = today.action_day - 1
