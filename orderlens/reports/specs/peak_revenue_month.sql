SELECT order_month, revenue, late_pct, coalesce(revenue = max(revenue) OVER (), false) AS is_peak
FROM v_monthly_revenue LEFT JOIN v_delivery_performance USING (order_month)
WHERE order_month IS NOT NULL
