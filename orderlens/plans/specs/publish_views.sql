SELECT view_name, row_count, coalesce(counted, 0)::BIGINT AS counted
FROM (
    SELECT 'v_monthly_revenue' AS view_name, count() AS row_count, sum(orders) AS counted FROM v_monthly_revenue
    UNION ALL SELECT 'v_revenue_by_state', count(), sum(orders) FROM v_revenue_by_state
    UNION ALL SELECT 'v_top_categories', count(), sum(items_sold) FROM v_top_categories
    UNION ALL SELECT 'v_seller_performance', count(), sum(orders) FROM v_seller_performance
    UNION ALL SELECT 'v_delivery_performance', count(), sum(delivered_orders) FROM v_delivery_performance
    UNION ALL SELECT 'v_payment_methods', count(), sum(orders) FROM v_payment_methods
    UNION ALL SELECT 'v_order_funnel', count(), sum(orders) FROM v_order_funnel
    UNION ALL SELECT 'v_customer_geo', count(), sum(orders) FROM v_customer_geo
)
