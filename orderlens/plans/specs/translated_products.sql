SELECT product_id, product_category_name, product_category_name_english
FROM raw_products LEFT JOIN raw_category_translation USING (product_category_name)
