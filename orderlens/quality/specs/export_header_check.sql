WITH shapes AS (
    SELECT file_name, max(position) AS records, list(DISTINCT value) FILTER (WHERE position = 0) AS present
    FROM drop_fields
    GROUP BY 1
), compared AS (
    SELECT file_name, source_name, coalesce(records, 0) AS records, names IS NULL AS unknown,
           coalesce(array_to_string(list_sort(list_filter(names, lambda name: NOT list_contains(coalesce(present, []),
               name))), ','), '')
               AS missing_columns,
           coalesce(array_to_string(list_sort(list_filter(present, lambda name: NOT list_contains(names, name))), ','),
               '')
               AS extra_columns
    FROM export_files LEFT JOIN shapes USING (file_name) LEFT JOIN drop_columns USING (source_name)
)
SELECT * EXCLUDE (unknown),
       CASE WHEN unknown THEN 'unknown_source' WHEN missing_columns <> '' THEN 'missing_columns'
            WHEN records = 0 THEN 'empty' ELSE 'ok' END AS verdict
FROM compared
