SELECT category, row_number() OVER (PARTITION BY category ORDER BY takings DESC, product_id) AS position,
       product_id, items_sold, takings::DOUBLE AS revenue,
       100 * takings::DOUBLE / nullif(sum(takings) OVER (PARTITION BY category), 0) AS category_revenue_pct
FROM product_takings JOIN dim_products USING (product_id)
QUALIFY position <= 5
