-- The delivered orders whose customer is known, with the customer's state, zip prefix and buyer id.
SELECT completed_orders.*, customer_state AS state, customer_zip_code_prefix AS zip_code_prefix, customer_unique_id
FROM completed_orders JOIN raw_customers USING (customer_id)
