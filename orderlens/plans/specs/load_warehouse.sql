SELECT 'dim_products' AS table_name, count() AS row_count FROM raw_products
UNION ALL SELECT 'dim_customers', count() FROM raw_customers
UNION ALL SELECT 'dim_sellers', count() FROM raw_sellers
UNION ALL SELECT 'dim_geography', count(DISTINCT geolocation_zip_code_prefix) FROM raw_geolocation
UNION ALL SELECT 'fact_orders', count() FROM raw_orders
UNION ALL SELECT 'order_items_detail', count() FROM raw_order_items
