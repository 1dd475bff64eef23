WITH paid AS (
    SELECT own.*, EXISTS (
               SELECT 1 FROM raw_order_payments AS other
               WHERE other.order_id = own.order_id AND other.payment_type IS NOT NULL
                 AND other.payment_type IS DISTINCT FROM own.payment_type
           ) AS is_split
    FROM raw_order_payments AS own SEMI JOIN completed_orders USING (order_id)
), types AS (
    SELECT payment_type, count() AS payments, count(DISTINCT order_id) AS orders,
           count(DISTINCT order_id) FILTER (WHERE is_split) AS split_orders,
           coalesce(sum(payment_value), 0)::DOUBLE AS paid_as_type
    FROM paid
    GROUP BY 1
)
SELECT types.*, coalesce(total_paid, 0) AS credited_as_first
FROM types LEFT JOIN v_payment_methods AS credited ON credited.payment_type IS NOT DISTINCT FROM types.payment_type
