SELECT *, replace(category_name, '_', ' ') AS spaced FROM chosen_category_names
