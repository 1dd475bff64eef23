-- The delivered units and revenue of each product id.
SELECT product_id, count() AS items_sold, coalesce(sum(price), 0) AS takings
FROM completed_items
WHERE product_id IS NOT NULL
GROUP BY 1
