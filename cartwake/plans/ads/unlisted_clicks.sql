SELECT log_partition, log_offset, event_time, user_id, ad_id FROM ad_clicks WHERE user_id NOT IN (FROM ad_blacklist)
