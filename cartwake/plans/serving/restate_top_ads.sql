SELECT event_day, area,
    '[' || array_to_string(list(json_object(ad_id, clicks)::VARCHAR ORDER BY clicks DESC, ad_id)[:3], ',') || ']'
        AS top_ads_json,
    sum(clicks)::BIGINT AS click_count
FROM (
    SELECT event_day, area, ad_id, count(*) AS clicks
    FROM ad_clicks
    WHERE user_id NOT IN (FROM ad_blacklist UNION FROM offenders)
    GROUP BY ALL
)
GROUP BY event_day, area
