SELECT user_id, product_id, product_name, count(*) AS open_clicks, max(action_ts) AS last_clicked_at
FROM timed_actions click
JOIN product_info ON product_id = nullif(click_product_id, -1)
WHERE kind = 'click' AND action_ts >= '2025-03-24' AND action_ts < '2025-03-31'
    AND user_id::VARCHAR NOT IN (FROM ad_blacklist)
    AND NOT EXISTS (
        FROM timed_actions purchase
        WHERE purchase.user_id = click.user_id AND purchase.kind <> 'click'
            AND purchase.action_ts >= click.action_ts AND purchase.action_ts < '2025-03-31'
            AND list_contains(
                string_split(concat_ws(',', purchase.order_product_ids, purchase.pay_product_ids), ','),
                product_id::VARCHAR
            )
    )
GROUP BY ALL
