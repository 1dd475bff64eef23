SELECT order_month, count() AS delivered_orders, mean(delivery_days) AS avg_delivery_days,
       mean(estimated_days) AS avg_estimated_days, mean(delivery_delta) AS avg_delta,
       count() FILTER (WHERE delivered_late) AS late_orders,
       (2000 * late_orders + delivered_orders) // (2 * delivered_orders) / 10 AS late_pct
FROM completed_orders
WHERE delivery_days IS NOT NULL
GROUP BY 1
ORDER BY 1
