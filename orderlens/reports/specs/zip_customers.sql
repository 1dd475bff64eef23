-- The number of customers in each zip prefix.
SELECT customer_zip_code_prefix AS zip_code_prefix, count() AS customers FROM raw_customers GROUP BY 1
