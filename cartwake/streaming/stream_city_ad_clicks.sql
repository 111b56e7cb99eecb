SELECT counter_key, coalesce(click_count, 0) + coalesce(clicks, 0) AS click_count, coalesce(clicks, 0) AS added
FROM stored_city_counts
FULL JOIN (
    SELECT concat_ws('_', event_day, area, city, ad_id) AS counter_key, count(*) AS clicks FROM ad_clicks GROUP BY ALL
) USING (counter_key)
