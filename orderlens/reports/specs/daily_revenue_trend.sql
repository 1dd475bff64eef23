WITH dated AS (
    SELECT * FROM state_orders WHERE order_date IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM dated
), daily AS (
    SELECT states.state, calendar.order_date, count(order_id) AS orders, coalesce(sum(revenue), 0) AS takings
    FROM (SELECT DISTINCT state FROM dated) AS states
    JOIN calendar ON true
    LEFT JOIN dated ON dated.state IS NOT DISTINCT FROM states.state AND dated.order_date = calendar.order_date
    GROUP BY 1, 2
)
SELECT state, order_date, orders, takings::DOUBLE AS revenue,
       mean(takings) OVER (PARTITION BY state ORDER BY order_date ROWS 6 PRECEDING) AS revenue_7d_avg,
       (sum(takings) OVER (PARTITION BY state ORDER BY order_date))::DOUBLE AS running_revenue
FROM daily
