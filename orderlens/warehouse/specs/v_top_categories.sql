SELECT category, count() AS items_sold, sum(price)::DOUBLE AS revenue, mean(price) AS avg_price
FROM completed_items JOIN dim_products USING (product_id)
GROUP BY 1
ORDER BY 3 DESC NULLS LAST, 1
