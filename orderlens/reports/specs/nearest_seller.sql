WITH stands AS (
    SELECT seller_id, lat, lng FROM raw_sellers JOIN placed_zips ON zip_code_prefix = seller_zip_code_prefix
), ways AS (
    SELECT zip_code_prefix, customers, seller_id,
           2 * 6371 * asin(sqrt(CASE WHEN home.lat + stands.lat IS NOT NULL THEN least(1,
               pow(sin(radians(stands.lat - home.lat) / 2), 2)
               + cos(radians(home.lat)) * cos(radians(stands.lat)) * pow(sin(radians(stands.lng - home.lng) / 2),
                   2)) END)) AS km
    FROM zip_customers JOIN placed_zips AS home USING (zip_code_prefix) LEFT JOIN stands ON true
)
SELECT zip_code_prefix, customers, first(seller_id ORDER BY km, seller_id) AS nearest_seller_id, min(km) AS distance_km,
       count() FILTER (WHERE km <= 50) AS sellers_within_50km
FROM ways
GROUP BY 1, 2
