SELECT hour_start, ad_id, count(*) FILTER (arrived_at < hour_start + INTERVAL 70 MINUTE) AS on_time_clicks,
    count(*) - on_time_clicks AS late_clicks
FROM (SELECT *, date_trunc('hour', event_time) AS hour_start FROM ad_clicks)
GROUP BY hour_start, ad_id
