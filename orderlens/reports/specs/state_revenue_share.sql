SELECT state, count() AS orders, sum(revenue)::DOUBLE AS revenue,
       100 * sum(revenue)::DOUBLE / nullif((SELECT sum(revenue) FROM state_orders), 0) AS revenue_pct,
       mean(delivery_days) AS avg_delivery_days,
       (SELECT mean(delivery_days) FROM state_orders) AS national_avg_delivery_days
FROM state_orders
GROUP BY 1
