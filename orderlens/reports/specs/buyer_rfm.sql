WITH buyers AS (
    SELECT customer_unique_id,
           floor(epoch(max(max(order_purchase_timestamp)) OVER () - max(order_purchase_timestamp)) / 86400)::BIGINT
               AS recency_days,
           count() AS orders, coalesce(sum(total_value), 0)::DOUBLE AS spend
    FROM buyer_orders
    GROUP BY 1
)
SELECT *,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count() OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count() OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count() OVER () AS m_score
FROM buyers
