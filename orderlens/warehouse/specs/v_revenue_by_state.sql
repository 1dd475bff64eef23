SELECT state, count() AS orders, sum(total_value)::DOUBLE AS total_value,
       mean(review_score) AS avg_review_score, mean(delivery_days) AS avg_delivery_days
FROM state_orders
GROUP BY 1
ORDER BY 3 DESC NULLS LAST, 1 NULLS FIRST
