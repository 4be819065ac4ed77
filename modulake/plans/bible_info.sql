WITH {bible_findings}
SELECT split_part(r.module, '.', 1) AS abr,
       CASE WHEN list_contains(h.cols, 'name') THEN r.name END AS name,
       CASE WHEN list_contains(h.cols, 'value') THEN r.value END AS value
FROM info_rows r JOIN b_has h ON h.module = r.module AND h.table_name = 'info'
WHERE r.module IN (SELECT module FROM b_valid)
