SELECT order_id, review_id, review_score, order_purchase_timestamp, answered_at AS review_answer_timestamp,
       floor(epoch(answered_at - order_purchase_timestamp) / 3600)::BIGINT AS hours_after_purchase
FROM typed_reviews JOIN typed_orders USING (order_id)
WHERE review_score <= 2
  AND answered_at BETWEEN order_purchase_timestamp AND order_purchase_timestamp + INTERVAL 720 HOUR
