WITH closest AS (
    SELECT customer_zip_code_prefix, zip_code_prefix AS used_zip, lat, lng
    FROM (SELECT DISTINCT customer_zip_code_prefix FROM raw_customers) JOIN placed_zips ON true
    QUALIFY row_number() OVER (
        PARTITION BY customer_zip_code_prefix ORDER BY abs(zip_code_prefix - customer_zip_code_prefix), zip_code_prefix
    ) = 1
)
SELECT customer_id,
       CASE WHEN used_zip IS NULL THEN 'none' WHEN used_zip = customer_zip_code_prefix THEN 'own'
           ELSE 'neighbour' END AS located_by,
       used_zip, lat, lng
FROM raw_customers LEFT JOIN closest USING (customer_zip_code_prefix)
