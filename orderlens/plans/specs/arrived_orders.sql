SELECT order_id, order_status, delivery_days FROM timed_orders WHERE delivery_days IS NOT NULL
