SELECT log_partition, log_offset, strftime(event_time, '%Y-%m-%d') AS day_label,
    strftime(event_time, '%Y-%m-%d %H:%M:%S') AS second_label
FROM ad_clicks
