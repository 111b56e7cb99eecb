SELECT log_partition, log_offset, concat_ws('_', event_day, ad_id, user_id) AS user_key,
    concat_ws('_', event_day, area, city, ad_id) AS city_key, 'top3_ads_per_day:' || event_day AS top_ads_key
FROM ad_clicks
