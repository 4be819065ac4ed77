WITH {bible_findings},
v AS (
  SELECT split_part(r.module, '.', 1) AS abr, WHOLE_INT(r.book_number) AS b, WHOLE_INT(r.chapter) AS c
  FROM verse_rows r JOIN b_has h ON h.module = r.module AND h.table_name = 'verses'
  WHERE r.module IN (SELECT module FROM b_valid)
)
SELECT abr, count(DISTINCT b) AS books,
       count(DISTINCT CASE WHEN b IS NOT NULL AND c IS NOT NULL THEN [b, c] END) AS chapters,
       count(*) AS verses
FROM v GROUP BY abr
