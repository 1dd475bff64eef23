WITH children AS (
    SELECT 'raw_order_items.order_id' AS link, order_id AS key FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments.order_id', order_id FROM raw_order_payments
    UNION ALL SELECT 'raw_order_reviews.order_id', order_id FROM raw_order_reviews
    UNION ALL SELECT 'raw_orders.customer_id', customer_id FROM raw_orders
    UNION ALL SELECT 'raw_order_items.product_id', product_id FROM raw_order_items
    UNION ALL SELECT 'raw_order_items.seller_id', seller_id FROM raw_order_items
    UNION ALL SELECT 'raw_products.product_category_name', product_category_name FROM raw_products
    UNION ALL SELECT 'raw_customers.customer_zip_code_prefix', customer_zip_code_prefix::VARCHAR FROM raw_customers
    UNION ALL SELECT 'raw_sellers.seller_zip_code_prefix', seller_zip_code_prefix::VARCHAR FROM raw_sellers
), parents AS (
    SELECT 'raw_order_items.order_id' AS link, list(order_id) AS keys FROM raw_orders
    UNION ALL SELECT 'raw_order_payments.order_id', list(order_id) FROM raw_orders
    UNION ALL SELECT 'raw_order_reviews.order_id', list(order_id) FROM raw_orders
    UNION ALL SELECT 'raw_orders.customer_id', list(customer_id) FROM raw_customers
    UNION ALL SELECT 'raw_order_items.product_id', list(product_id) FROM raw_products
    UNION ALL SELECT 'raw_order_items.seller_id', list(seller_id) FROM raw_sellers
    UNION ALL SELECT 'raw_products.product_category_name', list(product_category_name) FROM raw_category_translation
    UNION ALL SELECT 'raw_customers.customer_zip_code_prefix', list(geolocation_zip_code_prefix::VARCHAR)
        FROM raw_geolocation
    UNION ALL SELECT 'raw_sellers.seller_zip_code_prefix', list(geolocation_zip_code_prefix::VARCHAR)
        FROM raw_geolocation
), known AS (
    SELECT DISTINCT * FROM (SELECT link, unnest(keys) AS key FROM parents) WHERE key IS NOT NULL
), orphans AS (
    SELECT * FROM children ANTI JOIN known USING (link, key) WHERE key IS NOT NULL
), unused AS (
    SELECT * FROM known ANTI JOIN children USING (link, key)
)
SELECT link,
       (SELECT count() FROM children WHERE link = parents.link) AS child_rows,
       (SELECT count() FROM children WHERE link = parents.link AND key IS NULL) AS null_rows,
       (SELECT count() FROM orphans WHERE link = parents.link) AS orphan_rows,
       (SELECT count(DISTINCT key) FROM orphans WHERE link = parents.link) AS orphan_keys,
       (SELECT count() FROM unused WHERE link = parents.link) AS unused_keys
FROM parents
