WITH timed AS (
    SELECT *, count() OVER (PARTITION BY state) AS orders,
           rank() OVER (PARTITION BY state ORDER BY delivery_days DESC) - 1 AS slower
    FROM state_orders
    WHERE delivery_delta IS NOT NULL
)
SELECT state, count() AS delivered_orders, 100 * mean(delivered_late::INTEGER) AS late_pct,
       mean(estimated_days) AS avg_estimated_days,
       min(delivery_days) FILTER (WHERE 10 * slower <= orders) AS needed_days
FROM timed
GROUP BY 1
