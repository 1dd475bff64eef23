SELECT order_status, count() AS orders, sum(total_value)::DOUBLE AS total_value, mean(total_value) AS avg_order_value
FROM fact_orders
GROUP BY 1
