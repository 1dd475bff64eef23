-- How a refreshed warehouse differs from its full load. A refresh deletes nothing and changes three tables.
WITH versions AS (
    SELECT 'dim_customers' AS table_name, customer_id AS row_key, to_json(old) AS before, to_json(new) AS after
    FROM (SELECT * EXCLUDE (change) FROM dim_customers_upsert) AS new LEFT JOIN dim_customers AS old USING (customer_id)
    UNION ALL
    SELECT 'fact_orders', order_id, to_json(old), to_json(new)
    FROM refreshed_orders AS new LEFT JOIN fact_orders AS old USING (order_id)
    UNION ALL
    SELECT DISTINCT 'order_items_detail', order_id || ':' || order_item_id, to_json(old), to_json(new)
    FROM order_items_upsert AS new JOIN order_items_detail AS old USING (order_id, order_item_id)
), compared AS (
    SELECT table_name, row_key, (before ->> json_keys(after)[1]) IS NULL AS is_new,
           list_filter(json_keys(after), lambda name: (before ->> name) IS DISTINCT FROM (after ->> name)) AS names
    FROM versions
)
SELECT table_name, row_key, if(is_new, 'inserted', 'updated') AS change,
       if(is_new, NULL, array_to_string(names, ',')) AS changed_columns
FROM compared
WHERE len(names) > 0
