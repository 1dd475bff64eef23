SELECT state, order_month, count() AS orders, sum(revenue)::DOUBLE AS revenue
FROM state_orders
WHERE order_month IS NOT NULL
GROUP BY 1, 2
