SELECT seller_id, seller_state, count(DISTINCT order_id) AS orders, sum(price)::DOUBLE AS revenue,
       mean(price) AS avg_item_price
FROM completed_items JOIN raw_customers USING (customer_id) JOIN raw_sellers USING (seller_id)
WHERE customer_state = 'SP' AND order_purchase_timestamp >= '2017-07-01' AND order_purchase_timestamp < '2018-01-01'
GROUP BY 1, 2
