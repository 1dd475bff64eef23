SELECT item.*, customer_id, order_purchase_timestamp, order_status, order_month,
       (price + freight_value)::DECIMAL(18, 2) AS item_value
FROM raw_order_items AS item
LEFT JOIN timed_orders USING (order_id)
