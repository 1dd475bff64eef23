WITH dropped AS (
    SELECT record['customer_id'] AS customer_id, record['customer_unique_id'] AS customer_unique_id,
           try_cast(regexp_extract(record['customer_zip_code_prefix'], '^\s*([+-]?\d+)(\.0+)?\s*$', 1) AS BIGINT)
               AS customer_zip_code_prefix,
           array_to_string(list_transform(regexp_extract_all(record['customer_city'],
               '[\p{Lu}\p{Ll}\p{Lt}ªº]+|[^\p{Lu}\p{Ll}\p{Lt}ªº]+'),
                                          lambda run: upper(run[1]) || lower(run[2:])), '') AS customer_city,
           record['customer_state'] AS customer_state
    FROM accepted_records
    WHERE source_name = 'customers' AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name DESC, position DESC) = 1
), changed AS (
    SELECT * FROM dropped EXCEPT SELECT * FROM dim_customers
)
SELECT *, CASE WHEN customer_id IN (SELECT customer_id FROM dim_customers) THEN 'updated' ELSE 'inserted' END AS change
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM dim_customers WHERE customer_id NOT IN (SELECT customer_id FROM changed)
