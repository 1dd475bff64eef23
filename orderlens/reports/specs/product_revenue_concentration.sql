WITH ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(takings) OVER best_first AS so_far,
        sum(takings) OVER () AS total
    FROM product_takings
    WHERE takings > 0
    WINDOW best_first AS (ORDER BY takings DESC, product_id)
)
SELECT product_id, takings::DOUBLE AS revenue, position, 100 * so_far::DOUBLE / total AS cumulative_pct,
       CASE WHEN so_far - takings < 0.8 * total THEN 'A' WHEN so_far - takings < 0.95 * total THEN 'B'
           ELSE 'C' END AS abc_class
FROM ranked
