SELECT payment_type, count() AS orders, sum(payment_value)::DOUBLE AS total_paid,
       mean(payment_installments) AS avg_installments
FROM completed_orders
GROUP BY 1
ORDER BY 3 DESC NULLS LAST, 1 NULLS FIRST
