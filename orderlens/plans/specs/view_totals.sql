SELECT view_name, group_key, count() AS row_count, sum(counted)::BIGINT AS counted, sum(amount) AS amount
FROM (
    SELECT 'v_monthly_revenue', order_month, orders, revenue FROM v_monthly_revenue
    UNION ALL SELECT 'v_revenue_by_state', state, orders, total_value FROM v_revenue_by_state
    UNION ALL SELECT 'v_top_categories', category, items_sold, revenue FROM v_top_categories
    UNION ALL SELECT 'v_seller_performance', seller_id, orders, revenue FROM v_seller_performance
    UNION ALL SELECT 'v_delivery_performance', order_month, delivered_orders, NULL FROM v_delivery_performance
    UNION ALL SELECT 'v_payment_methods', payment_type, orders, total_paid FROM v_payment_methods
    UNION ALL SELECT 'v_order_funnel', order_status, orders, NULL FROM v_order_funnel
    UNION ALL SELECT 'v_customer_geo', state, orders, total_value FROM v_customer_geo
) AS view_rows(view_name, group_key, counted, amount)
GROUP BY ALL
