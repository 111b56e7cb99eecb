SELECT log_partition, log_offset, event_time, user_id, ad_id FROM accepted_clicks
