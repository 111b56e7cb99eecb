WITH items AS (
    SELECT kind, user_id, unnest(string_split(CASE kind WHEN 'click' THEN nullif(click_product_id, -1)::VARCHAR
                                                        WHEN 'order' THEN order_product_ids
                                                        WHEN 'pay' THEN pay_product_ids END, ',')) AS item
    FROM typed_actions
)
SELECT coalesce(item, known.product_id::VARCHAR) AS product_id, known.product_id IS NOT NULL AS listed, product_name,
    extend_info, count(*) FILTER (kind = 'click') AS click_count, count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count, count(DISTINCT user_id) FILTER (kind = 'pay') AS paying_users
FROM (FROM items WHERE item <> '') FULL JOIN product_info known ON item = known.product_id::VARCHAR
GROUP BY ALL
