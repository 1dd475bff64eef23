SELECT order_id, mean(review_score) AS review_score FROM raw_order_reviews WHERE order_id IS NOT NULL GROUP BY 1
