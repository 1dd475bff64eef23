WITH copies AS (
    SELECT 'order_items' AS source_name, order_id, coalesce(price, 0) + coalesce(freight_value, 0) AS amount,
           row_number() OVER (PARTITION BY item) AS copy
    FROM raw_order_items AS item
    UNION ALL
    SELECT 'order_payments', order_id, payment_value, row_number() OVER (PARTITION BY payment)
    FROM (SELECT * EXCLUDE (line_no) FROM raw_order_payments) AS payment
    UNION ALL
    SELECT 'order_reviews', order_id, 0, row_number() OVER (PARTITION BY review)
    FROM raw_order_reviews AS review
)
SELECT source_name, count(copy) AS row_count, count() FILTER (WHERE copy > 1) AS surplus_rows,
       count(DISTINCT order_id) FILTER (WHERE copy > 1) AS affected_orders,
       coalesce(sum(amount) FILTER (WHERE copy > 1), 0)::DOUBLE AS surplus_amount
FROM (VALUES ('order_items'), ('order_payments'), ('order_reviews')) AS names(source_name)
LEFT JOIN copies USING (source_name)
GROUP BY 1
