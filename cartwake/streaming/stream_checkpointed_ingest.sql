SELECT log_partition, log_offset, arrived_at, event_time, event_day, area, city, user_id, ad_id FROM ad_clicks
