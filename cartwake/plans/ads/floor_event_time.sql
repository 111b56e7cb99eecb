SELECT log_partition, log_offset, event_time, epoch_ms(ms // 10000 * 10000) AS bucket FROM ad_clicks
