SELECT order_id, order_purchase_timestamp, order_date FROM timed_orders
