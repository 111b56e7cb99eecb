SELECT arrived_at::DATE AS arrival_day, wait_seconds,
    count(*) FILTER (epoch_ms(arrived_at) - ms > wait_seconds * 1000) AS late_clicks, count(*) AS click_count,
    late_clicks / click_count AS late_share
FROM (SELECT *, unnest([5, 60, 600, 3600, 21600, 86400]) AS wait_seconds FROM ad_clicks)
GROUP BY arrival_day, wait_seconds
