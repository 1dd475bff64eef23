SELECT * FROM load_warehouse WHERE table_name = 'dim_customers'
