WITH times AS (
    SELECT order_id, typed.order_status,
           list_count([exported.order_purchase_timestamp, exported.order_approved_at,
               exported.order_delivered_carrier_date,
                       exported.order_delivered_customer_date, exported.order_estimated_delivery_date]) AS written,
           [typed.order_purchase_timestamp, typed.order_approved_at, typed.order_delivered_carrier_date,
            typed.order_delivered_customer_date] AS steps,
           list_filter(steps, lambda step: step IS NOT NULL) AS valid_steps,
           len(valid_steps) + (typed.order_estimated_delivery_date IS NOT NULL)::INTEGER AS readable
    FROM raw_orders AS exported JOIN typed_orders AS typed USING (order_id)
)
SELECT order_id, order_status,
       concat_ws(',',
                 CASE WHEN readable < written THEN 'bad_time' END,
                 CASE WHEN order_status = 'delivered' AND steps[4] IS NULL THEN 'no_delivery_time' END,
                 CASE WHEN steps[1] IS NULL THEN 'no_purchase_time' END,
                 CASE WHEN valid_steps <> list_sort(valid_steps) THEN 'out_of_order' END) AS reasons
FROM times
WHERE reasons <> ''
