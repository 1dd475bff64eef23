SELECT isodow(order_date) AS dow_number, order_dow, order_hour, count() AS orders
FROM completed_orders
WHERE order_date IS NOT NULL
GROUP BY ALL
ORDER BY 1, 3
