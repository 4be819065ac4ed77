WITH {bible_findings},
w AS (
  SELECT module, row_no,
         max(value) FILTER (WHERE column_name = 'indication') AS indication,
         max(value) FILTER (WHERE column_name = 'applicable_to') AS applicable_to,
         max(value) FILTER (WHERE column_name = 'language') AS language,
         max(value) FILTER (WHERE column_name = 'meaning') AS meaning
  FROM b_cells WHERE table_name = 'morphology_indications' GROUP BY module, row_no
)
SELECT split_part(module, '.', 1) AS abr, indication, applicable_to, language, meaning
FROM w WHERE module IN (SELECT module FROM b_valid)
