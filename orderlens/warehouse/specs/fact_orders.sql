SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       total_items, revenue, freight, total_value, payment_value, payment_installments, payment_type, review_score,
       delivery_days, estimated_days, delivery_delta, delivered_late, order_date, order_month, order_dow, order_hour
FROM timed_orders JOIN orders_with_rollups USING (order_id)
