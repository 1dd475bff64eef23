SELECT * EXCLUDE (update_id, exported_at),
       floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)::BIGINT AS delivery_days,
       floor(epoch(order_estimated_delivery_date - order_purchase_timestamp) / 86400)::BIGINT AS estimated_days,
       delivery_days - estimated_days AS delivery_delta,
       coalesce(delivery_days > estimated_days, false) AS delivered_late,
       order_purchase_timestamp::DATE AS order_date,
       strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
       dayname(order_purchase_timestamp) AS order_dow,
       hour(order_purchase_timestamp) AS order_hour
FROM latest_orders
LEFT JOIN item_rollup USING (order_id)
LEFT JOIN payment_rollup USING (order_id)
LEFT JOIN review_rollup USING (order_id)
