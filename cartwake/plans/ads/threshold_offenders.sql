SELECT event_day, ad_id, user_id, count(*) AS click_count, min(event_time) AS first_click,
    list(event_time ORDER BY event_time)[100] AS reached_at, max(event_time) AS last_click,
    user_id IN (FROM ad_blacklist) AS already_listed
FROM ad_clicks
GROUP BY event_day, ad_id, user_id
HAVING click_count >= 100
