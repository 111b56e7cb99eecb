WITH lists AS (
    SELECT user_id, session_id, action_time, kind, unnest(['category', 'product']) AS item_type,
        string_split(unnest(CASE kind WHEN 'order' THEN [order_category_ids, order_product_ids]
                                      ELSE [pay_category_ids, pay_product_ids] END), ',') AS items
    FROM typed_actions
    WHERE kind IN ('order', 'pay')
)
SELECT *
FROM (
    SELECT * EXCLUDE (items), generate_subscripts(items, 1)::INT AS item_position, unnest(items) AS item_id FROM lists
)
WHERE item_id <> ''
