SELECT epoch_ms(ms // 10000 * 10000) AS bucket, count(*) AS click_count FROM ad_clicks GROUP BY ALL
