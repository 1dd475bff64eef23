SELECT table_name, 'rows' AS metric, row_count::DOUBLE AS value FROM table_sizes
UNION ALL SELECT 'dim_products', 'categories', count(DISTINCT category) FROM dim_products
UNION ALL SELECT 'dim_customers', 'states', count(DISTINCT customer_state) FROM raw_customers
UNION ALL SELECT 'fact_orders', 'avg_delivery_days', avg_delivery_days FROM overall_delivery
UNION ALL SELECT 'fact_orders', 'late_pct', late_pct FROM overall_delivery
UNION ALL SELECT 'warehouse', 'rows_loaded', sum(row_count) FROM load_warehouse
