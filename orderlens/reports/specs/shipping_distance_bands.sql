WITH trips AS (
    SELECT freight_value, delivery_days,
           2 * 6371 * asin(sqrt(CASE WHEN origin.lat + goal.lat IS NOT NULL THEN least(1,
               pow(sin(radians(goal.lat - origin.lat) / 2), 2)
               + cos(radians(origin.lat)) * cos(radians(goal.lat)) * pow(sin(radians(goal.lng - origin.lng) / 2),
                   2)) END)) AS km
    FROM raw_order_items
    JOIN completed_orders USING (order_id)
    LEFT JOIN raw_sellers USING (seller_id)
    LEFT JOIN raw_customers USING (customer_id)
    LEFT JOIN placed_zips AS origin ON origin.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN placed_zips AS goal ON goal.zip_code_prefix = customer_zip_code_prefix
)
SELECT (floor(km / 250) * 250)::BIGINT AS band_km, count() AS items_sold, mean(km) AS avg_distance_km,
       mean(freight_value) AS avg_freight, mean(delivery_days) AS avg_delivery_days
FROM trips
GROUP BY 1
