SELECT order_month, avg_delivery_days, avg_estimated_days, avg_estimated_days / nullif(avg_delivery_days,
       0) AS buffer_ratio
FROM v_delivery_performance
ORDER BY order_month
