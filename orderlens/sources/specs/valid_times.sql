-- Every time text that is a real time in the one accepted format, with its value.
WITH texts AS (
    SELECT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS time_text
    FROM raw_orders
    UNION
    SELECT unnest([review_creation_date, review_answer_timestamp]) FROM raw_order_reviews
)
SELECT time_text, try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS read_as
FROM texts
WHERE strftime(read_as, '%Y-%m-%d %H:%M:%S') = time_text AND year(read_as) > 0
