SELECT view_name, outcome, count() AS fact_rows, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue
FROM (
    SELECT view_name, revenue,
           CASE WHEN view_name = 'v_order_funnel' THEN 'included'
                WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
                WHEN view_name = 'v_delivery_performance' AND delivery_days IS NULL THEN 'no_delivery_days'
                WHEN view_name NOT IN ('v_revenue_by_state', 'v_customer_geo') THEN 'included'
                WHEN customer.customer_id IS NULL THEN 'unknown_customer'
                WHEN view_name = 'v_customer_geo' AND zip_code_prefix IS NULL THEN 'unknown_zip'
                ELSE 'included' END AS outcome
    FROM fact_orders
    LEFT JOIN raw_customers AS customer USING (customer_id)
    LEFT JOIN zip_medians ON zip_code_prefix = customer_zip_code_prefix,
    unnest(['v_monthly_revenue', 'v_revenue_by_state', 'v_delivery_performance', 'v_payment_methods',
            'v_order_funnel', 'v_customer_geo']) AS names(view_name)
    UNION ALL
    SELECT view_name, price,
           CASE WHEN raw_orders.order_id IS NULL THEN 'unknown_order'
                WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
                WHEN view_name = 'v_top_categories' AND raw_products.product_id IS NULL THEN 'unknown_product'
                WHEN view_name = 'v_seller_performance' AND raw_sellers.seller_id IS NULL THEN 'unknown_seller'
                ELSE 'included' END
    FROM raw_order_items
    LEFT JOIN raw_orders USING (order_id)
    LEFT JOIN raw_products USING (product_id)
    LEFT JOIN raw_sellers USING (seller_id),
    unnest(['v_top_categories', 'v_seller_performance']) AS names(view_name)
)
GROUP BY ALL
