SELECT order_id, order_purchase_timestamp, order_hour FROM timed_orders
