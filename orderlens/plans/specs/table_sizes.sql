SELECT * FROM source_sizes UNION ALL SELECT * FROM load_warehouse
