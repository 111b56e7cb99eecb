SELECT event_day, ad_id, count(*) AS click_count, count(*) FILTER (listed) AS listed_clicks,
    count(*) FILTER (offends AND NOT listed) AS offender_clicks,
    count(*) FILTER (NOT offends AND NOT listed) AS clean_clicks,
    (listed_clicks + offender_clicks) / click_count AS suspect_share
FROM (SELECT *, user_id IN (FROM ad_blacklist) AS listed, user_id IN (FROM offenders) AS offends FROM ad_clicks)
GROUP BY event_day, ad_id
