SELECT *, row_number() OVER (PARTITION BY action_day
                             ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INT AS rank
FROM daily_categories
QUALIFY rank <= 10
