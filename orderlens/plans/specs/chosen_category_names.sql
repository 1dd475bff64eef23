SELECT product_id, coalesce(product_category_name_english, product_category_name, 'unknown') AS category_name
FROM translated_products
