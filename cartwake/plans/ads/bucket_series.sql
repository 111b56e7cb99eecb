SELECT epoch_ms(ms // 10000 * 10000) AS bucket, count(*) AS click_count,
    row_number() OVER (ORDER BY bucket) AS series_position,
    (sum(click_count) OVER (ORDER BY bucket))::BIGINT AS running_count
FROM ad_clicks
GROUP BY bucket
