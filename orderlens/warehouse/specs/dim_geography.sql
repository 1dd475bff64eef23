SELECT zip_code_prefix, lat, lng,
       array_to_string(list_transform(regexp_extract_all(city, '[\p{Lu}\p{Ll}\p{Lt}ªº]+|[^\p{Lu}\p{Ll}\p{Lt}ªº]+'),
                                      lambda run: upper(run[1]) || lower(run[2:])), '') AS city,
       state
FROM zip_medians JOIN zip_names USING (zip_code_prefix)
