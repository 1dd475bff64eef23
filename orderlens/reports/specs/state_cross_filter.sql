WITH chosen AS (
    SELECT customer_id FROM raw_customers WHERE customer_state IN ('RJ', 'MG')
), kept AS (
    SELECT * FROM fact_orders SEMI JOIN chosen USING (customer_id)
)
SELECT 'v_monthly_revenue' AS view_name, order_month AS group_key, count() AS row_total, sum(revenue)::DOUBLE AS amount
FROM kept WHERE order_status = 'delivered' GROUP BY 2
UNION ALL
SELECT 'v_top_categories', category, count(), sum(price)::DOUBLE
FROM completed_items JOIN chosen USING (customer_id) JOIN dim_products USING (product_id) GROUP BY 2
UNION ALL
SELECT 'v_payment_methods', payment_type, count(), sum(payment_value)::DOUBLE
FROM kept WHERE order_status = 'delivered' GROUP BY 2
UNION ALL
SELECT 'v_order_funnel', order_status, count(), (2000 * count() + (SELECT count() FROM kept)) // (2 * (SELECT count()
       FROM kept)) / 10
FROM kept GROUP BY 2
