SELECT order_id, count() AS payments, coalesce(sum(payment_value), 0)::DECIMAL(18, 2) AS payment_value,
       max(payment_installments) AS payment_installments,
       first(payment_type ORDER BY file_name, position) FILTER (WHERE payment_type IS NOT NULL) AS payment_type
FROM dropped_payments
WHERE order_id IS NOT NULL
GROUP BY 1
