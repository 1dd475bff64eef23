SELECT * FROM order_context WHERE order_status = 'delivered'
