SELECT counter_key, sum(click_count)::BIGINT AS click_count
FROM (FROM stored_city_counts UNION ALL SELECT concat_ws('_', event_day, area, city, ad_id), 1 FROM ad_clicks)
GROUP BY counter_key
