SELECT order_id, order_status, total_value, payment_value, (payment_value - total_value)::DECIMAL(18, 2) AS difference,
       CASE WHEN payment_value IS NULL THEN 'no_payment' WHEN total_value IS NULL THEN 'no_items'
            WHEN payment_value > total_value THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM item_rollup FULL JOIN payment_rollup USING (order_id) LEFT JOIN raw_orders USING (order_id)
WHERE payment_value IS DISTINCT FROM total_value
