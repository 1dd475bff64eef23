SELECT item.*, customer_id, order_purchase_timestamp, order_status,
       strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
       (price + freight_value)::DECIMAL(18, 2) AS item_value
FROM raw_order_items AS item
LEFT JOIN latest_orders USING (order_id)
