-- This holds as long as no two users share a counter, which takes an underscore in an ad id.
WITH counted AS (
    SELECT *, coalesce(click_count, 0) + count(*) OVER (PARTITION BY counter_key ORDER BY batch) AS running
    FROM (SELECT *, concat_ws('_', event_day, ad_id, user_id) AS counter_key FROM ad_clicks)
    LEFT JOIN stored_user_counts USING (counter_key)
    WHERE user_id NOT IN (FROM ad_blacklist)
)
SELECT counter_key, sum(click_count)::BIGINT AS click_count
FROM (
    FROM stored_user_counts
    UNION ALL
    SELECT counter_key, 1
    FROM counted
    QUALIFY batch <= coalesce(min(batch) FILTER (running >= 100) OVER (PARTITION BY user_id), batch)
)
GROUP BY counter_key
