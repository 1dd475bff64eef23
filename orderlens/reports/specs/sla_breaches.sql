SELECT order_month, delivered_orders, late_orders, late_pct, 10 * late_orders > delivered_orders AS breached
FROM v_delivery_performance
