SELECT 'blacklist' AS store_key, 'set' AS kind, user_id AS field, NULL::VARCHAR AS value FROM ad_blacklist
UNION ALL SELECT 'date:adv:userid:click', 'hash', counter_key, click_count::VARCHAR FROM stored_user_counts
UNION ALL SELECT 'date:area:city:ads', 'hash', counter_key, click_count::VARCHAR FROM stored_city_counts
UNION ALL SELECT store_key, 'hash', area, top_ads_json FROM stored_top_ads
WHERE starts_with(store_key, 'top3_ads_per_day:')
