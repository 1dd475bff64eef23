SELECT customer_state AS state, order_month, order_status, count(delivered_late) AS orders,
       count() FILTER (WHERE delivered_late) AS late_orders, sum(payment_value)::DECIMAL(18, 2) AS payment_value,
       mean(review_score) AS avg_review_score, count(order_item_id) AS items,
       sum(item_value)::DECIMAL(18, 2) AS item_value
FROM (SELECT * FROM refreshed_orders UNION ALL BY NAME SELECT * FROM order_items_upsert)
LEFT JOIN dim_customers_upsert USING (customer_id)
GROUP BY 1, 2, 3
