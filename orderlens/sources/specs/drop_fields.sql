-- One row per field of every CSV drop. The header is record 0.
WITH pieces AS (
    SELECT file_name, source_name,
           regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10),
                              '(?s)("(?:[^"]|"")*"|[^,\n]*?)(,|\r?\n)') AS list
    FROM export_files
), numbered AS (
    SELECT file_name, source_name, unnest(list) AS piece, generate_subscripts(list, 1) AS piece_no FROM pieces
), lined AS (
    SELECT *, regexp_replace(piece, '(,|\r?\n)$', '') AS written,
           count(*) FILTER (WHERE ends_with(piece, chr(10))) OVER (
               PARTITION BY file_name ORDER BY piece_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line
    FROM numbered
), filled AS (
    SELECT * FROM lined QUALIFY count(*) OVER (PARTITION BY file_name, line) > 1 OR written <> ''
)
SELECT file_name, source_name,
       dense_rank() OVER (PARTITION BY file_name ORDER BY line) - 1 AS position,
       row_number() OVER (PARTITION BY file_name, line ORDER BY piece_no) AS field_no,
       CASE WHEN regexp_full_match(written, '(?s)".*"') THEN replace(written[2:-2], '""', '"') ELSE written END AS value
FROM filled
