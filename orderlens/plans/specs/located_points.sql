SELECT * FROM typed_points
