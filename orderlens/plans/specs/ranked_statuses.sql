SELECT * FROM value_by_status ORDER BY total_value DESC NULLS LAST, order_status NULLS FIRST
