WITH fields AS (
    SELECT order_id AS row_id, column_name, time_text
    FROM raw_orders UNPIVOT INCLUDE NULLS (time_text FOR column_name IN (COLUMNS('_(timestamp|at|date)$')))
    UNION ALL
    SELECT review_id, column_name, time_text
    FROM raw_order_reviews UNPIVOT INCLUDE NULLS (time_text FOR column_name IN (COLUMNS('_(timestamp|date)$')))
)
SELECT row_id, column_name, time_text, read_as FROM fields LEFT JOIN valid_times USING (time_text)
