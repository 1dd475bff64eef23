SELECT order_id, order_item_id, product_id, category FROM raw_order_items JOIN dim_products USING (product_id)
