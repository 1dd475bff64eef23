SELECT product_id,
       array_to_string(list_transform(regexp_extract_all(spaced, '[\p{Lu}\p{Ll}\p{Lt}ªº]+|[^\p{Lu}\p{Ll}\p{Lt}ªº]+'),
                                      lambda run: upper(run[1]) || lower(run[2:])), '') AS category,
       CASE WHEN NOT isnan(COLUMNS('_(g|cm)$')) THEN COLUMNS('_(g|cm)$') END
FROM (
    SELECT *, replace(coalesce(product_category_name_english, product_category_name, 'unknown'), '_', ' ') AS spaced
    FROM raw_products LEFT JOIN raw_category_translation USING (product_category_name)
)
