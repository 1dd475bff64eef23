SELECT customer_state AS state, date_trunc('hour', order_purchase_timestamp) AS hour_start, count() AS orders,
       count() FILTER (WHERE order_status = 'canceled') AS canceled_orders
FROM typed_orders JOIN raw_customers USING (customer_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
