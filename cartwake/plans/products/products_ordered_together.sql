WITH items AS (
    SELECT basket, item, count(*) OVER (PARTITION BY item) AS orders
    FROM (SELECT row_number() OVER () AS basket, order_product_ids FROM typed_actions WHERE kind = 'order'),
        unnest(list_distinct(string_split(order_product_ids, ','))) AS listed(item)
    WHERE item <> ''
)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
    pair_orders * (SELECT count(DISTINCT basket) FROM items) / (orders_a * orders_b) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.orders, b.orders
HAVING pair_orders >= 3
