SELECT * FROM late_counts ORDER BY order_month NULLS LAST
