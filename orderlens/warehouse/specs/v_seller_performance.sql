SELECT seller_id, seller_city, seller_state, count(DISTINCT order_id) AS orders,
       sum(price)::DOUBLE AS revenue, mean(price) AS avg_item_price
FROM completed_items JOIN dim_sellers USING (seller_id)
GROUP BY ALL
ORDER BY 5 DESC NULLS LAST, 1
