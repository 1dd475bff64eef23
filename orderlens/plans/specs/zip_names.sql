SELECT zip_code_prefix,
       arg_min(city, line_no) FILTER (WHERE city IS NOT NULL) AS city,
       arg_min(state, line_no) FILTER (WHERE state IS NOT NULL) AS state
FROM zip_points
GROUP BY 1
