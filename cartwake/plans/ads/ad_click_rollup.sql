SELECT (4 - bit_count(grouping(event_day, area, city, ad_id)))::INT AS depth, event_day, area, city, ad_id,
    count(*) AS click_count, count(DISTINCT user_id) AS users
FROM ad_clicks
GROUP BY ROLLUP (event_day, area, city, ad_id)
HAVING click_count > 0
