SELECT seller_id, count(DISTINCT order_id) AS orders FROM raw_order_items GROUP BY 1
