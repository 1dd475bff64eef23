WITH parcels AS (
    SELECT seller_state, state AS customer_state, order_id, delivery_days, delivered_late,
           count() AS units, sum(freight_value) AS parcel_freight
    FROM raw_order_items JOIN state_orders USING (order_id) JOIN raw_sellers USING (seller_id)
    GROUP BY ALL
)
SELECT seller_state, customer_state, sum(units)::BIGINT AS items_sold, coalesce(sum(parcel_freight),
       0)::DOUBLE AS freight,
       count() AS orders, mean(delivery_days) AS avg_delivery_days,
       100 * mean(delivered_late::INTEGER) FILTER (WHERE delivery_days IS NOT NULL) AS late_pct
FROM parcels
GROUP BY 1, 2
