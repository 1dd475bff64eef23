SELECT *, (2000 * late_orders + orders) // (2 * orders) / 10 AS late_pct FROM late_counts
