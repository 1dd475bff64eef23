-- The items of delivered orders.
SELECT * FROM order_items_detail WHERE order_status = 'delivered'
