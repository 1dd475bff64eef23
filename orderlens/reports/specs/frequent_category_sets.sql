WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, category FROM completed_items JOIN dim_products USING (product_id)
), needed AS (
    SELECT greatest(3, (count(DISTINCT order_id) + 999) // 1000) AS baskets FROM members
), found AS (
    SELECT order_id, category AS categories, category AS highest, 1::BIGINT AS set_size
    FROM members
    QUALIFY count() OVER (PARTITION BY category) >= (SELECT baskets FROM needed)
    UNION ALL
    SELECT order_id, categories || '|' || category, category, set_size + 1
    FROM found JOIN members USING (order_id)
    WHERE category > highest
    QUALIFY count() OVER (PARTITION BY categories, category) >= (SELECT baskets FROM needed)
)
SELECT categories, set_size, count() AS orders FROM found GROUP BY 1, 2
