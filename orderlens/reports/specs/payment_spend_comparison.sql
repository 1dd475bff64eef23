SELECT payment_type, count() AS orders, mean(total_value) AS avg_spend, mean(payment_installments) AS avg_installments,
       100 * (mean(total_value) / nullif((SELECT mean(total_value)
           FROM completed_orders WHERE payment_type = 'boleto'), 0) - 1)
           AS pct_above_baseline
FROM completed_orders
GROUP BY 1
