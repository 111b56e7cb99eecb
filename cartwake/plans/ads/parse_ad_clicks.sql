SELECT log_partition, log_offset, arrived_at, event_time, area, city, user_id, ad_id, event_day FROM ad_clicks
