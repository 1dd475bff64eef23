SELECT order_id, order_purchase_timestamp, order_dow FROM timed_orders
