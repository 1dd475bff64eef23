SELECT order_id, customer_id, order_purchase_timestamp, order_status FROM typed_orders
