SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (
    UNPIVOT (
        SELECT 'user_visit_action' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM user_visit_action
        UNION ALL BY NAME
        SELECT 'user_info' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM user_info
        UNION ALL BY NAME
        SELECT 'product_info' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM product_info
        UNION ALL BY NAME
        SELECT 'city_info' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM city_info
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled
)
