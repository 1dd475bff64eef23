WITH counted (object_name, row_count, filled) AS (
    SELECT 'dim_products', (SELECT count() FROM dim_products), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM dim_products) AS filled
    UNION ALL SELECT 'dim_customers', (SELECT count() FROM dim_customers), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM dim_customers) AS filled
    UNION ALL SELECT 'dim_sellers', (SELECT count() FROM dim_sellers), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM dim_sellers) AS filled
    UNION ALL SELECT 'dim_geography', (SELECT count() FROM dim_geography), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM dim_geography) AS filled
    UNION ALL SELECT 'fact_orders', (SELECT count() FROM fact_orders), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM fact_orders) AS filled
    UNION ALL SELECT 'order_items_detail', (SELECT count() FROM order_items_detail), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM order_items_detail) AS filled
    UNION ALL SELECT 'v_monthly_revenue', (SELECT count() FROM v_monthly_revenue), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM v_monthly_revenue) AS filled
    UNION ALL SELECT 'v_revenue_by_state', (SELECT count() FROM v_revenue_by_state), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM v_revenue_by_state) AS filled
    UNION ALL SELECT 'v_top_categories', (SELECT count() FROM v_top_categories), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM v_top_categories) AS filled
    UNION ALL SELECT 'v_seller_performance', (SELECT count() FROM v_seller_performance), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM v_seller_performance) AS filled
    UNION ALL SELECT 'v_delivery_performance', (SELECT count() FROM v_delivery_performance), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM v_delivery_performance) AS filled
    UNION ALL SELECT 'v_payment_methods', (SELECT count() FROM v_payment_methods), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM v_payment_methods) AS filled
    UNION ALL SELECT 'v_order_funnel', (SELECT count() FROM v_order_funnel), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM v_order_funnel) AS filled
    UNION ALL SELECT 'v_customer_geo', (SELECT count() FROM v_customer_geo), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM v_customer_geo) AS filled
)
SELECT object_name, if(object_name LIKE 'v\_%' ESCAPE '\', 'view', 'table') AS kind, position, column_name,
       row_count, row_count - (filled ->> column_name)::BIGINT AS null_count
FROM counted, unnest(json_keys(filled)) WITH ORDINALITY AS listed (column_name, position)
