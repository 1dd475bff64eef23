SELECT state, order_delivered_customer_date::DATE - back::INTEGER AS window_start, count() AS delivered_orders,
       count() FILTER (WHERE delivered_late) AS late_orders
FROM state_orders JOIN range(7) AS steps(back) ON true
WHERE delivery_days IS NOT NULL
GROUP BY 1, 2
HAVING 10 * late_orders > delivered_orders
