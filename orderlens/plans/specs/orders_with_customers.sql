SELECT order_id, customer_id, customer_state AS state FROM raw_orders JOIN raw_customers USING (customer_id)
