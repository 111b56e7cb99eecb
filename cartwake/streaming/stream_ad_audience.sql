SELECT event_day, ad_id, coalesce(gender, 'UNKNOWN') AS gender, coalesce(age_band, 'UNKNOWN') AS age_band,
    count(*) AS click_count
FROM ad_clicks LEFT JOIN user_labels ON user_labels.user_id::VARCHAR = ad_clicks.user_id
GROUP BY ALL
