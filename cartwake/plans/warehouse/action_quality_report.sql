WITH counts AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (session_id IS NULL) AS null_session,
        count(*) FILTER (action_ts IS NULL) AS bad_time,
        count(*) FILTER (action_ts IS NOT NULL AND date IS DISTINCT FROM left(action_time, 10)) AS date_mismatch,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_visit_action)) AS repeated_row,
        count(*) FILTER ((click_category_id <> -1)::INT + (order_category_ids IS NOT NULL)::INT
                         + (pay_category_ids IS NOT NULL)::INT >= 2) AS mixed_kind,
        count(*) FILTER (NOT regexp_full_match(
            concat_ws(',', '0', order_category_ids, order_product_ids, pay_category_ids, pay_product_ids),
            '[0-9]+(,[0-9]+)*')) AS bad_list,
        count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user,
        count(*) FILTER (click_product_id <> -1
                         AND click_product_id NOT IN (SELECT product_id FROM product_info)) AS unknown_product,
        count(*) FILTER (city_id NOT IN (SELECT city_id FROM city_info)) AS unknown_city
    FROM typed_actions
)
SELECT check_name, failing_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME check_name VALUE failing_rows)
