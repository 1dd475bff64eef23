SELECT order_status, orders, (2000 * orders + all_orders) // (2 * all_orders) / 10 AS pct
FROM status_shares
ORDER BY 2 DESC, 1 NULLS FIRST
