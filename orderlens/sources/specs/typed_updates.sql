-- The distinct order updates with their five times read.
SELECT DISTINCT update_id, exported_at, order_id, customer_id, order_status,
       CASE WHEN strftime(try_strptime(COLUMNS('^order_.*_(timestamp|at|date)$'), '%Y-%m-%d %H:%M:%S'),
           '%Y-%m-%d %H:%M:%S')
                 = COLUMNS('^order_.*_(timestamp|at|date)$')
                 AND NOT starts_with(COLUMNS('^order_.*_(timestamp|at|date)$'), '0000')
            THEN try_strptime(COLUMNS('^order_.*_(timestamp|at|date)$'), '%Y-%m-%d %H:%M:%S') END
FROM raw_order_updates
