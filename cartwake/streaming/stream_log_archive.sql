SELECT log_partition, log_offset, arrived_at, line FROM ad_records
