WITH firsts AS (
    SELECT *, max(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id) AS last_purchase
    FROM buyer_orders
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) = 1
)
SELECT order_month AS cohort_month, delivered_late AS first_was_late, count() AS buyers,
       count() FILTER (WHERE last_purchase > order_delivered_customer_date AND last_purchase > order_purchase_timestamp)
           AS returned_buyers,
       100 * returned_buyers / buyers AS return_pct
FROM firsts
WHERE order_delivered_customer_date IS NOT NULL
GROUP BY 1, 2
