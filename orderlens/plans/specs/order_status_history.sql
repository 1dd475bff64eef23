WITH versions AS (
    SELECT order_id, order_status, NULL::TIMESTAMP AS valid_from FROM raw_orders
    UNION ALL
    SELECT order_id, order_status, exported_at FROM raw_order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id, exported_at ORDER BY update_id DESC) = 1
), starts AS (
    SELECT * FROM versions
    WINDOW in_time AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER in_time
)
SELECT order_id, row_number() OVER in_time AS version, order_status, valid_from,
       lead(valid_from) OVER in_time AS valid_to, lead(valid_from) OVER in_time IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
