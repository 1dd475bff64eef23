SELECT order_id, order_item_id, price, freight_value, item_value FROM order_items_detail
