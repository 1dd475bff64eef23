SELECT seller_id, seller_zip_code_prefix,
       array_to_string(list_transform(regexp_extract_all(seller_city,
           '[\p{Lu}\p{Ll}\p{Lt}ªº]+|[^\p{Lu}\p{Ll}\p{Lt}ªº]+'),
                                      lambda run: upper(run[1]) || lower(run[2:])), '') AS seller_city,
       seller_state
FROM raw_sellers
