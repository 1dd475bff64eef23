WITH limits AS (
    SELECT order_id, seller_id, min(try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S')) AS ship_by
    FROM raw_order_items
    WHERE seller_id IS NOT NULL
      AND strftime(try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = shipping_limit_date
    GROUP BY 1, 2
), handovers AS (
    SELECT seller_id, order_delivered_carrier_date > ship_by AS missed, delivered_late
    FROM limits JOIN timed_orders USING (order_id)
    WHERE order_delivered_carrier_date IS NOT NULL
)
SELECT seller_id, count() AS dispatched_orders, count() FILTER (WHERE missed) AS missed_limits,
       100 * missed_limits / dispatched_orders AS missed_pct,
       count() FILTER (WHERE delivered_late AND missed) AS late_after_missing,
       count() FILTER (WHERE delivered_late AND NOT missed) AS late_after_meeting
FROM handovers
GROUP BY 1
