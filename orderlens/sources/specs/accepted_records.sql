-- The records of the drops that have all required columns, each a map from header name to value.
WITH header AS (
    SELECT file_name, field_no, value AS name, list(value) OVER (PARTITION BY file_name) AS present
    FROM drop_fields
    WHERE position = 0
    QUALIFY row_number() OVER (PARTITION BY file_name, value ORDER BY field_no) = 1
)
SELECT file_name, source_name, position,
       map(list(name ORDER BY field_no), list(
           CASE WHEN value NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                                   '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
                THEN value END ORDER BY field_no
       )) AS record
FROM drop_fields
JOIN header USING (file_name, field_no)
JOIN drop_columns USING (source_name)
WHERE position > 0 AND list_has_all(present, names)
GROUP BY file_name, source_name, position
