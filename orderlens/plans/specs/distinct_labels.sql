SELECT 'category' AS column_name, count(DISTINCT category) AS labels FROM dim_products
UNION ALL SELECT 'customer_state', count(DISTINCT customer_state) FROM raw_customers
