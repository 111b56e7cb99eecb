SELECT event_day, area, ad_id, count(*) AS click_count, count(DISTINCT city) AS cities,
    row_number() OVER (PARTITION BY event_day, area ORDER BY click_count DESC, ad_id)::INT AS rank
FROM accepted_clicks
GROUP BY event_day, area, ad_id
QUALIFY rank <= 3
