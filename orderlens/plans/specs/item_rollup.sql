SELECT order_id, max(order_item_id) AS total_items,
       coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue,
       coalesce(sum(freight_value), 0)::DECIMAL(18, 2) AS freight,
       (revenue + freight)::DECIMAL(18, 2) AS total_value
FROM raw_order_items
WHERE order_id IS NOT NULL
GROUP BY 1
