SELECT 'malformed_key' AS finding, counter_key AS subject, click_count AS stored_count, NULL::BIGINT AS counter_total
FROM imported_counters
WHERE NOT is_valid
UNION ALL
SELECT 'unlisted_offender', user_id, max(click_count), NULL
FROM imported_counters
WHERE user_id IS NOT NULL AND click_count >= 100 AND user_id NOT IN (FROM ad_blacklist)
GROUP BY user_id
UNION ALL
SELECT 'top_ad_differs', concat_ws('_', event_day, area, top.ad_id), top.click_count,
    coalesce(sum(counter.click_count) FILTER (counter.ad_id = top.ad_id), 0)::BIGINT AS counter_total
FROM imported_top_ads top JOIN imported_counters counter USING (event_day, area)
GROUP BY event_day, area, top.ad_id, top.click_count
HAVING counter_total <> top.click_count
