SELECT strftime(event_time, '%Y-%m-%d %H:%M:%S') AS second_label, count(*) AS click_count,
    row_number() OVER (ORDER BY second_label) AS series_position,
    (sum(click_count) OVER (ORDER BY second_label))::BIGINT AS running_count
FROM ad_clicks
GROUP BY second_label
