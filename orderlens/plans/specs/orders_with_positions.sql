SELECT order_id, customer_state AS state, zip_code_prefix, lat, lng
FROM raw_orders
JOIN raw_customers USING (customer_id)
JOIN zip_medians ON zip_code_prefix = customer_zip_code_prefix
