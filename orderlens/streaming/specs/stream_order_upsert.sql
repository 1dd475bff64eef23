SELECT * FROM latest_orders
