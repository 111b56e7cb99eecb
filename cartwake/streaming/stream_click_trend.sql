SELECT epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 60000) AS window_end,
    epoch_ms(ms // 10000 * 10000) AS bucket, count(*) AS click_count
FROM (SELECT ms, (epoch_ms(arrived_at) // 10000 - unnest(range(6))) * 10000 AS start_ms FROM ad_clicks)
GROUP BY ALL
