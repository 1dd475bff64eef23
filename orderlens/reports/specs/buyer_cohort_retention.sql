WITH marked AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_unique_id) AS first_date FROM buyer_orders
), cohorts AS (
    SELECT *, strftime(first_date, '%Y-%m') AS cohort_month,
           count(DISTINCT customer_unique_id) OVER (PARTITION BY strftime(first_date, '%Y-%m')) AS cohort_buyers
    FROM marked
)
SELECT cohort_month, date_diff('month', first_date, order_date) AS months_since,
       count(DISTINCT customer_unique_id) AS active_buyers, cohort_buyers,
       100 * active_buyers / cohort_buyers AS retention_pct, coalesce(sum(total_value), 0)::DOUBLE AS total_value
FROM cohorts
GROUP BY 1, 2, 4
