-- The different products of each delivered order.
SELECT DISTINCT order_id, product_id FROM completed_items WHERE product_id IS NOT NULL
