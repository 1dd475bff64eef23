SELECT order_id, coalesce(sum(payment_value), 0)::DECIMAL(18, 2) AS payment_value,
       max(payment_installments) AS payment_installments,
       arg_min(payment_type, line_no) FILTER (WHERE payment_type IS NOT NULL) AS payment_type
FROM raw_order_payments
WHERE order_id IS NOT NULL
GROUP BY 1
