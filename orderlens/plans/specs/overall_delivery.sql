SELECT mean(delivery_days) AS avg_delivery_days, 100 * mean(delivered_late::INTEGER) AS late_pct
FROM timed_orders
WHERE delivery_days IS NOT NULL
