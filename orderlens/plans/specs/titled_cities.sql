SELECT customer_id, exported.customer_city, cleaned.customer_city AS titled
FROM raw_customers AS exported JOIN dim_customers AS cleaned USING (customer_id)
