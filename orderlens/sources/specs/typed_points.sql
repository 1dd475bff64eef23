-- The geocoded points with NaN as null.
SELECT line_no,
       geolocation_zip_code_prefix AS zip_code_prefix,
       CASE WHEN NOT isnan(geolocation_lat) THEN geolocation_lat END AS lat,
       CASE WHEN NOT isnan(geolocation_lng) THEN geolocation_lng END AS lng,
       geolocation_city AS city,
       geolocation_state AS state
FROM raw_geolocation
