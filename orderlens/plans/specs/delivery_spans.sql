SELECT order_id, delivery_days, estimated_days FROM timed_orders
