SELECT grouping(state) = 1 AS all_states, grouping(half_year) = 1 AS all_periods, state, half_year, count() AS orders,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue, coalesce(sum(total_value), 0)::DOUBLE AS spend,
       coalesce(sum(delivery_days), 0)::BIGINT AS delivery_days_sum, count(delivery_days) AS delivery_days_count,
       coalesce(sum(review_score), 0) AS score_sum, count(review_score) AS score_count,
       count() FILTER (WHERE delivered_late) AS late_orders
FROM (SELECT *, year(order_date) || CASE WHEN month(order_date) <= 6 THEN '-H1' ELSE '-H2' END AS half_year
       FROM state_orders)
GROUP BY CUBE (state, half_year)
