SELECT state, lat, lng, count() AS orders, sum(total_value)::DOUBLE AS total_value
FROM state_orders JOIN zip_medians USING (zip_code_prefix)
GROUP BY ALL
