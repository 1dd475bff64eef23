-- Every order in its latest version, with the update that it comes from, if any.
SELECT * FROM (SELECT * FROM typed_orders UNION ALL BY NAME SELECT * FROM typed_updates)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC NULLS LAST, update_id DESC) = 1
