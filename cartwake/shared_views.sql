WITH
typed_actions AS (
    SELECT *, action_ts::DATE AS action_day
    FROM (
        SELECT *,
            CASE WHEN strftime(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = action_time
                      AND action_time >= '0001'
                 THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS action_ts,
            CASE WHEN click_category_id <> -1 THEN 'click'
                 WHEN order_category_ids IS NOT NULL THEN 'order'
                 WHEN pay_category_ids IS NOT NULL THEN 'pay'
                 WHEN search_keyword IS NOT NULL THEN 'search'
                 ELSE 'other' END AS kind
        FROM user_visit_action
    )
),
timed_actions AS (SELECT * FROM typed_actions WHERE action_ts IS NOT NULL),
session_actions AS (SELECT * FROM timed_actions WHERE session_id IS NOT NULL),
report_actions AS (SELECT * FROM typed_actions WHERE date BETWEEN '2025-03-04' AND '2025-03-29'),
session_steps AS (
    SELECT *, row_number() OVER session AS step, lead(page_id) OVER session AS next_page,
        epoch_ms(lead(action_ts) OVER session) - epoch_ms(action_ts) AS dwell_ms
    FROM session_actions
    WINDOW session AS (PARTITION BY session_id ORDER BY action_ts, page_id)
),
category_items AS (
    SELECT *
    FROM (
        SELECT *, unnest(string_split(CASE kind WHEN 'click' THEN click_category_id::VARCHAR
                                                WHEN 'order' THEN order_category_ids
                                                WHEN 'pay' THEN pay_category_ids END, ',')) AS category_id
        FROM typed_actions
    )
    WHERE category_id <> ''
),
report_categories AS (
    SELECT category_id, count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count,
        row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT AS rank
    FROM category_items
    WHERE date BETWEEN '2025-03-04' AND '2025-03-29'
    GROUP BY category_id
),
daily_categories AS (
    SELECT action_day, category_id, count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
    FROM category_items
    WHERE action_ts IS NOT NULL
    GROUP BY ALL
),
page_pairs AS (
    SELECT session_id, page_id AS from_page,
        lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page
    FROM typed_actions
    WHERE session_id IS NOT NULL AND action_time IS NOT NULL
    QUALIFY to_page IS NOT NULL
),
report_page_pairs AS (
    SELECT session_id, page_id AS from_page,
        lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page
    FROM report_actions
    WHERE session_id IS NOT NULL AND action_time IS NOT NULL
    QUALIFY to_page IS NOT NULL
),
searches AS (
    -- Unicode lower case turns a dotted capital I into two characters; lower() alone does not.
    SELECT *, lower(replace(trim(search_keyword, ' '), 'İ', 'i' || chr(775))) AS keyword
    FROM timed_actions
    WHERE kind = 'search' AND keyword <> ''
),
conditions AS (
    SELECT condition_name, nullif(settings ->> 'startDate', '') AS start_date,
        nullif(settings ->> 'endDate', '') AS end_date, string_split(settings ->> 'targetPageFlow', ',') AS flow
    FROM (SELECT condition_name, try_cast(params_json AS JSON) AS settings FROM report_conditions)
    WHERE json_type(settings) = 'OBJECT'
),
ad_records AS (
    SELECT log_partition, log_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at, line,
        string_split(rtrim(line, ' '), ' ') AS fields,
        CASE WHEN line IS NULL OR rtrim(line, ' ') = '' THEN 'no_line'
             WHEN len(fields) < 5 THEN 'too_few_fields'
             WHEN NOT regexp_full_match(fields[1], '[0-9]{1,13}') THEN 'bad_time' END AS reason
    FROM ads_log
),
ad_clicks AS (
    SELECT log_partition, log_offset, arrived_at, epoch_ms(arrived_at) // 5000 AS batch,
        try_cast(fields[1] AS BIGINT) AS ms, epoch_ms(ms) AS event_time, event_time::DATE AS event_day,
        fields[2] AS area, fields[3] AS city, fields[4] AS user_id, fields[5] AS ad_id
    FROM ad_records
    WHERE reason IS NULL
),
offenders AS (SELECT DISTINCT user_id FROM ad_clicks GROUP BY event_day, ad_id, user_id HAVING count(*) >= 100),
bans AS (
    SELECT user_id, NULL::TIMESTAMP AS banned_at FROM ad_blacklist
    UNION ALL
    SELECT user_id, epoch_ms((min(batch) + 1) * 5000)
    FROM (SELECT *, count(*) OVER (PARTITION BY event_day, ad_id, user_id ORDER BY batch) AS running FROM ad_clicks)
    WHERE running >= 100 AND user_id NOT IN (FROM ad_blacklist)
    GROUP BY user_id
),
accepted_clicks AS (
    SELECT ad_clicks.*
    FROM ad_clicks LEFT JOIN bans USING (user_id)
    WHERE bans.user_id IS NULL OR arrived_at < banned_at
),
top_ads_entries AS (
    SELECT 'top3_ads_per_day:' || event_day AS store_key, area,
        '{' || array_to_string(list(to_json(ad_id) || ':' || clicks ORDER BY clicks DESC, ad_id)[:3], ',') || '}'
            AS top_ads_json
    FROM (SELECT event_day, area, ad_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL)
    GROUP BY event_day, area
),
imported_counters AS (
    WITH split AS (
        SELECT *, string_split(counter_key, '_') AS pieces,
            coalesce(strftime(try_strptime(pieces[1], '%Y-%m-%d'), '%Y-%m-%d') = pieces[1], false)
                AND pieces[1] >= '0001' AND len(pieces) >= least_pieces AS is_valid
        FROM (
            SELECT 'user' AS store, 3 AS least_pieces, * FROM stored_user_counts
            UNION ALL SELECT 'city', 4, * FROM stored_city_counts
        )
    )
    SELECT store, counter_key, is_valid, CASE WHEN is_valid THEN pieces[1]::DATE END AS event_day,
        CASE WHEN is_valid AND store = 'city' THEN array_to_string(pieces[2:-3], '_') END AS area,
        CASE WHEN is_valid AND store = 'city' THEN pieces[-2] END AS city,
        CASE WHEN is_valid THEN pieces[if(store = 'city', -1, 2)] END AS ad_id,
        CASE WHEN is_valid AND store = 'user' THEN array_to_string(pieces[3:], '_') END AS user_id,
        click_count
    FROM split
),
imported_top_ads AS (
    WITH entries AS (
        SELECT try_strptime(store_key, 'top3_ads_per_day:%Y-%m-%d')::DATE AS event_day, area,
            try_cast(top_ads_json AS JSON) AS document, json_type(document) = 'ARRAY' AS is_list
        FROM stored_top_ads
        WHERE strftime(event_day, 'top3_ads_per_day:%Y-%m-%d') = store_key
    ),
    objects AS (
        SELECT *
        FROM (SELECT *, unnest(if(is_list, json_extract(document, '$[*]'), [document])) AS object FROM entries)
        QUALIFY bool_and(json_type(object) = 'OBJECT' AND (NOT is_list OR len(json_keys(object)) = 1))
            OVER (PARTITION BY event_day, area)
    ),
    members AS (
        SELECT event_day, area, unnest(json_keys(object)) AS ad_id, unnest(json_extract(object, '$.*')) AS value
        FROM objects
    )
    SELECT event_day, area, ad_id, try_cast(value AS BIGINT) AS click_count,
        row_number() OVER (PARTITION BY event_day, area ORDER BY click_count DESC, ad_id)::INT AS rank
    FROM members
    WINDOW entry AS (PARTITION BY event_day, area)
    QUALIFY bool_and(json_type(value) IN ('BIGINT', 'UBIGINT') AND click_count IS NOT NULL) OVER entry
        AND count(DISTINCT ad_id) OVER entry = count(*) OVER entry
),
user_labels AS (
    SELECT user_id,
        nullif(lower(replace(trim(gender, ' '), 'İ', 'i' || chr(775))), '') AS gender,
        CASE WHEN age BETWEEN 1 AND 119 THEN (age // 10 * 10)::VARCHAR END AS age_band,
        nullif(lower(replace(trim(professional, ' '), 'İ', 'i' || chr(775))), '') AS professional
    FROM user_info
)
