WITH stages AS (
    SELECT order_month, unnest(['approval', 'handling', 'transit']) AS stage,
           epoch(unnest([order_approved_at - order_purchase_timestamp,
                         order_delivered_carrier_date - order_approved_at,
                         order_delivered_customer_date - order_delivered_carrier_date])) / 3600 AS hours
    FROM completed_orders
    WHERE order_month IS NOT NULL
)
SELECT order_month, stage, count() AS orders, mean(hours) AS avg_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM stages
WHERE hours >= 0
GROUP BY 1, 2
