SELECT seller_id, count(order_id) AS orders,
       count() FILTER (WHERE order_status = 'canceled') AS canceled_orders,
       count(delivery_days) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
       count() FILTER (WHERE order_status = 'delivered' AND delivered_late) AS late_orders,
       mean(review_score) AS avg_review_score
FROM raw_sellers LEFT JOIN (SELECT * FROM seller_orders JOIN fact_orders USING (order_id)) USING (seller_id)
GROUP BY 1
