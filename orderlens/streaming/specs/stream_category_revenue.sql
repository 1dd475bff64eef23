SELECT order_month, category, count() AS items_sold, sum(price)::DOUBLE AS revenue
FROM completed_items JOIN dim_products USING (product_id)
GROUP BY 1, 2
