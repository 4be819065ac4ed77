WITH {dictionary_findings},
w AS (
  SELECT module, row_no,
         max(value) FILTER (WHERE column_name = 'group_id') AS group_id,
         max(value) FILTER (WHERE column_name = 'strong_number') AS strong_number
  FROM d_cells WHERE table_name = 'cognate_strong_numbers' GROUP BY module, row_no
)
SELECT split_part(module, '.', 1) AS abr, module, WHOLE_INT(group_id) AS group_id, strong_number
FROM w WHERE module IN (SELECT module FROM d_valid)
