WITH RECURSIVE links AS (
    SELECT a.zip_code_prefix AS one, b.zip_code_prefix AS other
    FROM placed_zips AS a
    JOIN placed_zips AS b ON 2 * 6371 * asin(sqrt(CASE WHEN a.lat + b.lat IS NOT NULL THEN least(1,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)) END)) <= 5
), reached AS (
    SELECT zip_code_prefix, zip_code_prefix AS member FROM placed_zips
    UNION
    SELECT zip_code_prefix, other FROM reached JOIN links ON one = member
)
SELECT reached.zip_code_prefix, min(member) AS zone_id, count() AS zone_zips,
       coalesce(sum(customers), 0)::BIGINT AS zone_customers
FROM reached LEFT JOIN zip_customers ON zip_customers.zip_code_prefix = member
GROUP BY 1
