SELECT log_partition, date_trunc('hour', arrived_at) AS hour_start, count(*) AS records, count(reason) AS unreadable,
    max(log_offset) - min(log_offset) + 1 - records AS missing_offsets, count(*) FILTER (delay > 60000) AS late_clicks,
    count(*) FILTER (delay < 0) AS early_clicks, max(delay) AS max_delay_ms
FROM (SELECT *, CASE WHEN reason IS NULL THEN epoch_ms(arrived_at) - fields[1]::BIGINT END AS delay FROM ad_records)
GROUP BY log_partition, hour_start
