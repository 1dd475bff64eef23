SELECT file_name, count() AS records, count(DISTINCT order_id) AS orders,
       coalesce(sum(payment_value), 0)::DECIMAL(18, 2) AS payment_value
FROM dropped_payments
GROUP BY 1
