WITH progress AS (
    SELECT order_month,
           CASE WHEN order_delivered_customer_date IS NOT NULL THEN if(review_score IS NULL, 3, 4)
                WHEN order_delivered_carrier_date IS NOT NULL THEN 2
                WHEN order_approved_at IS NOT NULL THEN 1
                ELSE 0 END AS step
    FROM fact_orders
    WHERE order_month IS NOT NULL
)
SELECT order_month, count() AS placed, count() FILTER (WHERE step >= 1) AS approved,
       count() FILTER (WHERE step >= 2) AS shipped, count() FILTER (WHERE step >= 3) AS arrived,
       count() FILTER (WHERE step = 4) AS reviewed, 100 * arrived / placed AS arrived_pct
FROM progress
GROUP BY 1
