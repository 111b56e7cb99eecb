WITH hourly AS (
    SELECT ad_id, date_trunc('hour', event_time) AS hour_start, count(*) AS click_count FROM ad_clicks GROUP BY ALL
)
SELECT ad_id, hour_start, click_count, earlier / 24 AS baseline,
    click_count >= 10 AND 24 * click_count >= 5 * earlier AS is_spike
FROM (
    SELECT *, (
        SELECT coalesce(sum(click_count), 0)
        FROM hourly past
        WHERE past.ad_id = this.ad_id AND date_diff('hour', past.hour_start, this.hour_start) BETWEEN 1 AND 24
    ) AS earlier
    FROM hourly this
)
