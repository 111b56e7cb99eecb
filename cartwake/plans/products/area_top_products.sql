WITH per_city AS (
    SELECT area, click_product_id AS product_id, city_id, count(*) AS clicks
    FROM typed_actions JOIN city_info USING (city_id)
    WHERE kind = 'click' AND click_product_id <> -1 AND area IS NOT NULL
    GROUP BY ALL
)
SELECT area, product_id, product_name, sum(clicks)::BIGINT AS click_count,
    row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id)::INT AS rank,
    first(city_id ORDER BY clicks DESC, city_id) AS top_city_id, max(clicks) / click_count AS top_city_share
FROM per_city LEFT JOIN product_info USING (product_id)
GROUP BY area, product_id, product_name
QUALIFY rank <= 3
