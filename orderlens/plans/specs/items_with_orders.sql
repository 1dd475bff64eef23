SELECT order_id, order_item_id, customer_id, order_purchase_timestamp, order_status FROM order_items_detail
