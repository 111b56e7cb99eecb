WITH RECURSIVE items AS (
    SELECT DISTINCT basket, item
    FROM (SELECT row_number() OVER () AS basket, order_category_ids FROM typed_actions WHERE kind = 'order'),
        unnest(string_split(order_category_ids, ',')) AS listed(item)
    WHERE item <> ''
),
subsets AS (
    SELECT basket, item AS category_ids, item AS last_item, 1 AS set_size FROM items
    UNION ALL
    SELECT basket, category_ids || ',' || item, item, set_size + 1
    FROM subsets JOIN items USING (basket)
    WHERE item > last_item
)
SELECT category_ids, set_size, count(*) AS baskets, baskets / total AS support
FROM subsets, (SELECT count(DISTINCT basket) AS total FROM items)
GROUP BY category_ids, set_size, total
HAVING baskets >= 3 AND baskets * 200 >= total
