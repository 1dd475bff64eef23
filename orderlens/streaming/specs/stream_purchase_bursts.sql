WITH gaps AS (
    SELECT customer_unique_id, order_purchase_timestamp AS time,
           time - lag(time) OVER (PARTITION BY customer_unique_id ORDER BY time) > INTERVAL 30 MINUTE AS starts
    FROM typed_orders JOIN raw_customers USING (customer_id)
    WHERE time IS NOT NULL AND customer_unique_id IS NOT NULL
), numbered AS (
    SELECT *, count() FILTER (WHERE starts) OVER (PARTITION BY customer_unique_id ORDER BY time) AS burst FROM gaps
)
SELECT customer_unique_id, min(time) AS burst_start, max(time) AS burst_end, count() AS orders
FROM numbered
GROUP BY customer_unique_id, burst
HAVING count() >= 2
