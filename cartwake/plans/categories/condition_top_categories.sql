SELECT condition_name, category_id, count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count,
    row_number() OVER (PARTITION BY condition_name
                       ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT AS rank
FROM category_items
JOIN conditions ON (start_date IS NULL OR date >= start_date) AND (end_date IS NULL OR date <= end_date)
GROUP BY condition_name, category_id
QUALIFY rank <= 10
