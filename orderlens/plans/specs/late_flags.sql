SELECT order_id, delivery_delta, delivered_late FROM timed_orders
