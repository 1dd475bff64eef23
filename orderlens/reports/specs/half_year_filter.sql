SELECT year(order_date) || CASE WHEN month(order_date) <= 6 THEN '-H1'
       ELSE '-H2' END AS half_year, state, count() AS orders,
       coalesce(sum(units), 0)::BIGINT AS items_sold, sum(total_value)::DOUBLE AS total_value
FROM state_orders LEFT JOIN (SELECT order_id, count() AS units FROM raw_order_items GROUP BY 1) USING (order_id)
WHERE half_year IN ('2017-H1', '2018-H1')
GROUP BY 1, 2
