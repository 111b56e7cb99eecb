SELECT epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 60000) AS window_end, ad_id, count(*) AS click_count
FROM (SELECT ad_id, (ms // 10000 - unnest(range(6))) * 10000 AS start_ms FROM ad_clicks)
GROUP BY ALL
