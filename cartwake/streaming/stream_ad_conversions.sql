SELECT event_day, ad_id, count(*) AS click_count, count(*) FILTER (converts) AS converted_clicks,
    converted_clicks / click_count AS conversion_rate
FROM (
    SELECT *, EXISTS (
        FROM timed_actions placed
        WHERE kind = 'order' AND placed.user_id::VARCHAR = click.user_id
            AND epoch_ms(action_ts) - click.ms BETWEEN 0 AND 1800000
    ) AS converts
    FROM ad_clicks click
)
GROUP BY event_day, ad_id
