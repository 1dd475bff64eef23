SELECT state, count() AS delivered_orders, count() FILTER (WHERE delivered_late) AS late_orders,
       (2000 * late_orders + delivered_orders) // (2 * delivered_orders) / 10 AS late_pct
FROM state_orders
WHERE delivery_days IS NOT NULL
GROUP BY 1
ORDER BY late_pct DESC, state NULLS FIRST
