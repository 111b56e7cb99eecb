SELECT log_partition, log_offset, line, reason FROM ad_records WHERE reason IS NOT NULL
