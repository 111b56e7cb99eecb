SELECT category_id, kind, count(*) AS mentions FROM category_items GROUP BY ALL
