WITH {dictionary_findings},
w AS (
  SELECT module, row_no,
         max(value) FILTER (WHERE column_name = 'indication') AS indication,
         max(value) FILTER (WHERE column_name = 'topic') AS topic
  FROM d_cells WHERE table_name = 'morphology_topics' GROUP BY module, row_no
)
SELECT split_part(module, '.', 1) AS abr, module, indication, topic
FROM w WHERE module IN (SELECT module FROM d_valid)
