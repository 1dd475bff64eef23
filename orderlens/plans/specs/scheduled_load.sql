SELECT table_name, NULL::VARCHAR AS failed_source, row_count,
       CASE table_name WHEN 'fact_orders' THEN (SELECT count() FROM completed_orders)
                       WHEN 'order_items_detail' THEN (SELECT count() FROM completed_items) END AS delivered_rows
FROM load_warehouse
