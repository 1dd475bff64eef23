SELECT *
FROM (SELECT order_id FROM raw_orders)
LEFT JOIN item_rollup USING (order_id)
LEFT JOIN payment_rollup USING (order_id)
LEFT JOIN review_rollup USING (order_id)
