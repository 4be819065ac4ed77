WITH {dictionary_findings},
w AS (
  SELECT module, row_no,
         max(value) FILTER (WHERE column_name = 'type') AS type,
         max(value) FILTER (WHERE column_name = 'input') AS input,
         max(value) FILTER (WHERE column_name = 'output') AS output
  FROM d_cells WHERE table_name = 'words_processing' GROUP BY module, row_no
)
SELECT split_part(module, '.', 1) AS abr, module, type, input, output
FROM w WHERE module IN (SELECT module FROM d_valid)
