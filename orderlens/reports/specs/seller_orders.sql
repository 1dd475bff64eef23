-- The different orders of each seller id.
SELECT DISTINCT order_id, seller_id FROM raw_order_items WHERE seller_id IS NOT NULL
