SELECT order_id, order_item_id, seller_id, seller_city, seller_state
FROM raw_order_items JOIN dim_sellers USING (seller_id)
