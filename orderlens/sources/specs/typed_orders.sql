-- The orders with their five times read. Text that doesn't print back the same is not a time.
SELECT order_id, customer_id, order_status,
       CASE WHEN strftime(try_strptime(COLUMNS('_(timestamp|at|date)$'), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                 = COLUMNS('_(timestamp|at|date)$')
                 AND NOT starts_with(COLUMNS('_(timestamp|at|date)$'), '0000')
            THEN try_strptime(COLUMNS('_(timestamp|at|date)$'), '%Y-%m-%d %H:%M:%S') END
FROM raw_orders
