SELECT order_id, order_purchase_timestamp, order_month FROM timed_orders
