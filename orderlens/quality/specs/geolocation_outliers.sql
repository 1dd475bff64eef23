SELECT line_no, zip_code_prefix,
       CASE WHEN abs(point.lat) > 90 OR abs(point.lng) > 180 THEN 'out_of_range' ELSE 'far' END AS reason,
       CASE WHEN reason = 'far' THEN 2 * 6371 * asin(sqrt(CASE WHEN point.lat + centre.lat IS NOT NULL THEN least(1,
           pow(sin(radians(centre.lat - point.lat) / 2), 2)
           + cos(radians(point.lat)) * cos(radians(centre.lat)) * pow(sin(radians(centre.lng - point.lng) / 2),
               2)) END))
       END AS distance_km
FROM zip_points AS point LEFT JOIN placed_zips AS centre USING (zip_code_prefix)
WHERE point.lat IS NOT NULL AND point.lng IS NOT NULL AND (reason = 'out_of_range' OR distance_km > 50)
