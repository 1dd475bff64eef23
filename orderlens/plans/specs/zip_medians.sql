SELECT zip_code_prefix, median(lat) AS lat, median(lng) AS lng FROM zip_points GROUP BY 1
