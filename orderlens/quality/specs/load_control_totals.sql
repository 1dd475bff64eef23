WITH orphan_items AS (
    SELECT * FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
), orphan_payments AS (
    SELECT * FROM raw_order_payments ANTI JOIN raw_orders USING (order_id)
), totals(table_name, measure, exported, of_unknown_orders, stored) AS (
    SELECT 'dim_products', 'rows', (SELECT count() FROM raw_products), 0, count() FROM dim_products
    UNION ALL
    SELECT 'dim_customers', 'rows', (SELECT count() FROM raw_customers), 0, count() FROM dim_customers
    UNION ALL
    SELECT 'dim_sellers', 'rows', (SELECT count() FROM raw_sellers), 0, count() FROM dim_sellers
    UNION ALL
    SELECT 'dim_geography', 'rows', (SELECT count(DISTINCT geolocation_zip_code_prefix) FROM raw_geolocation), 0,
           count() FROM dim_geography
    UNION ALL
    SELECT 'fact_orders', 'rows', (SELECT count() FROM raw_orders), 0, count() FROM fact_orders
    UNION ALL
    SELECT 'fact_orders', 'revenue', (SELECT sum(price) FROM raw_order_items), (SELECT sum(price) FROM orphan_items),
           sum(revenue) FROM fact_orders
    UNION ALL
    SELECT 'fact_orders', 'freight', (SELECT sum(freight_value) FROM raw_order_items),
           (SELECT sum(freight_value) FROM orphan_items), sum(freight) FROM fact_orders
    UNION ALL
    SELECT 'fact_orders', 'payment_value', (SELECT sum(payment_value) FROM raw_order_payments),
           (SELECT sum(payment_value) FROM orphan_payments), sum(payment_value) FROM fact_orders
    UNION ALL
    SELECT 'order_items_detail', 'rows', (SELECT count() FROM raw_order_items), 0, count() FROM order_items_detail
    UNION ALL
    SELECT 'order_items_detail', 'price', (SELECT sum(price) FROM raw_order_items), 0, sum(price)
    FROM order_items_detail
)
SELECT table_name, measure, coalesce(COLUMNS(['exported', 'of_unknown_orders', 'stored']), 0)::DOUBLE,
       coalesce(totals.exported, 0) - coalesce(totals.of_unknown_orders, 0) = coalesce(totals.stored, 0) AS balanced
FROM totals
