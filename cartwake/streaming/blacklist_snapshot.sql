SELECT user_id FROM ad_blacklist
