WITH taken AS (
    SELECT timed_orders.*, customer_state AS state
    FROM timed_orders JOIN raw_customers USING (customer_id)
    WHERE order_date IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
), calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM taken
), days AS (
    SELECT state, day, day > order_estimated_delivery_date::DATE AS past_estimate,
           day >= order_date
           AND coalesce(day < order_delivered_customer_date::DATE, order_status IS DISTINCT FROM 'delivered') AS is_open
    FROM taken JOIN calendar ON true
)
SELECT state, day, count() FILTER (WHERE is_open) AS open_orders,
       count() FILTER (WHERE is_open AND past_estimate) AS overdue_orders
FROM days
GROUP BY 1, 2
