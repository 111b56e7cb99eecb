SELECT action_day, actions.* EXCLUDE (action_day, action_ts, kind),
    users.user_id IS NOT NULL AS user_listed, age, professional, gender,
    cities.city_id IS NOT NULL AS city_listed, city_name, area,
    product_id IS NOT NULL AS product_listed, product_name, extend_info
FROM typed_actions actions
LEFT JOIN user_info users ON users.user_id = actions.user_id
LEFT JOIN city_info cities ON cities.city_id = actions.city_id
LEFT JOIN product_info ON product_id = nullif(click_product_id, -1)
