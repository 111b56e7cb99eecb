SELECT event_day, area, city, ad_id, count(*) AS click_count FROM ad_clicks GROUP BY ALL
