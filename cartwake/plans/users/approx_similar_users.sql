WITH clicked AS (
    SELECT user_id, click_product_id, count(*) OVER (PARTITION BY user_id) AS products
    FROM typed_actions
    WHERE kind = 'click' AND click_product_id <> -1
    GROUP BY user_id, click_product_id
    QUALIFY products >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_products,
    shared_products / (a.products + b.products - shared_products) AS similarity
FROM clicked a JOIN clicked b ON a.click_product_id = b.click_product_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.products, b.products
HAVING similarity >= 0.5
