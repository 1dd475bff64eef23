SELECT order_month, count() AS orders, sum(COLUMNS(['revenue', 'freight', 'total_value']))::DOUBLE,
       mean(total_value) AS avg_order_value, mean(review_score) AS avg_review_score,
       mean(delivery_days) AS avg_delivery_days
FROM completed_orders
GROUP BY 1
ORDER BY 1 NULLS LAST
