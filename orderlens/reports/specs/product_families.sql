WITH RECURSIVE links AS (
    SELECT product_a AS one, product_b AS other FROM products_bought_together
    UNION ALL
    SELECT product_b, product_a FROM products_bought_together
), reached AS (
    SELECT DISTINCT product_id, product_id AS relative FROM basket_products
    UNION
    SELECT product_id, other FROM reached JOIN links ON one = relative
)
SELECT product_id, min(relative) AS family_id, count() AS family_size FROM reached GROUP BY 1
