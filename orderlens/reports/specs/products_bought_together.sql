WITH counted AS (
    SELECT *, count() OVER (PARTITION BY product_id) AS baskets FROM basket_products
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count() AS orders_together,
       a.baskets AS orders_a, b.baskets AS orders_b,
       count() * (SELECT count(DISTINCT order_id) FROM basket_products) / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count() >= 2
