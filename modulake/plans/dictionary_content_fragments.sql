WITH {dictionary_findings},
w AS (
  SELECT module, row_no,
         max(value) FILTER (WHERE column_name = 'id') AS id,
         max(value) FILTER (WHERE column_name = 'fragment') AS fragment
  FROM d_cells WHERE table_name = 'content_fragments' GROUP BY module, row_no
)
SELECT split_part(module, '.', 1) AS abr, module, id, fragment
FROM w WHERE module IN (SELECT module FROM d_valid)
