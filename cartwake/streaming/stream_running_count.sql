SELECT event_day, ad_id, user_id, count(*) AS click_count FROM ad_clicks GROUP BY ALL
