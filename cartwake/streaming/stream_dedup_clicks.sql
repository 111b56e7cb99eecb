SELECT log_partition, log_offset, event_time, area, city, user_id, ad_id
FROM ad_clicks
QUALIFY row_number() OVER (PARTITION BY ms, area, city, user_id, ad_id
                           ORDER BY arrived_at, log_partition, log_offset) = 1
