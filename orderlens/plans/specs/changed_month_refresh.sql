WITH touched AS (
    SELECT coalesce(strftime(order_purchase_timestamp, '%Y-%m'), 'unknown') AS month
    FROM (SELECT * FROM typed_orders UNION ALL BY NAME SELECT * FROM latest_orders)
    WHERE order_id IN (SELECT order_id FROM raw_order_updates)
), months AS (
    SELECT coalesce(order_month, 'unknown') AS order_month, count() AS orders,
           count() FILTER (WHERE order_status = 'delivered') AS delivered_orders,
           coalesce(sum(revenue) FILTER (WHERE order_status = 'delivered'), 0)::DOUBLE AS revenue
    FROM fact_orders_upsert
    GROUP BY 1
)
SELECT *, order_month IN (SELECT month FROM touched) AS refreshed FROM months
