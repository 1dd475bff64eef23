SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       array_to_string(list_transform(regexp_extract_all(customer_city,
           '[\p{Lu}\p{Ll}\p{Lt}ªº]+|[^\p{Lu}\p{Ll}\p{Lt}ªº]+'),
                                      lambda run: upper(run[1]) || lower(run[2:])), '') AS customer_city,
       customer_state
FROM raw_customers
