SELECT order_status, count() AS orders, (SELECT count() FROM raw_orders) AS all_orders FROM raw_orders GROUP BY 1
