-- The geocoded points that have a zip prefix.
SELECT * FROM located_points WHERE zip_code_prefix IS NOT NULL
