WITH rated AS (
    SELECT seller_id, review_score, answered_at FROM typed_reviews JOIN seller_orders USING (order_id)
)
SELECT order_id, sale.seller_id, count(review_score) AS prior_reviews, mean(review_score) AS prior_avg_score
FROM seller_orders AS sale
JOIN typed_orders USING (order_id)
LEFT JOIN rated ON rated.seller_id = sale.seller_id AND answered_at < order_purchase_timestamp
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
