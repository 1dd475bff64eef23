WITH all_payments AS (
    SELECT order_id, payment_type, payment_installments, payment_value, NULL AS file_name, line_no AS position
    FROM raw_order_payments
    UNION ALL BY NAME
    SELECT * FROM dropped_payments
), paid AS (
    SELECT order_id, coalesce(sum(payment_value), 0)::DECIMAL(18, 2) AS amount,
           max(payment_installments) AS installments,
           first(payment_type ORDER BY file_name NULLS FIRST, position)
               FILTER (WHERE payment_type IS NOT NULL) AS first_type
    FROM all_payments
    GROUP BY 1
), scored AS (
    SELECT order_id, mean(review_score) AS score
    FROM (SELECT order_id, review_score FROM raw_order_reviews
          UNION ALL SELECT order_id, review_score FROM review_csv_ingest)
    GROUP BY 1
)
SELECT fact_orders.* REPLACE (amount AS payment_value, installments AS payment_installments,
                              first_type AS payment_type, score AS review_score)
FROM fact_orders LEFT JOIN paid USING (order_id) LEFT JOIN scored USING (order_id)
