WITH {bible_findings},
m AS (
  SELECT split_part(r.module, '.', 1) AS abr,
         CASE WHEN list_contains(h.cols, 'book_number') THEN r.book_number END AS b,
         CASE WHEN list_contains(h.cols, 'chapter') THEN r.chapter END AS c,
         CASE WHEN list_contains(h.cols, 'verse') THEN r.verse END AS v
  FROM verse_rows r JOIN b_has h ON h.module = r.module AND h.table_name = 'verses'
), t AS (
  SELECT abr, WHOLE_INT(b) AS book_number, WHOLE_INT(c) AS chapter, WHOLE_INT(v) AS verse FROM m
)
SELECT abr, book_number, chapter, verse, count(*) AS copies FROM t
WHERE abr IS NOT NULL AND book_number IS NOT NULL AND chapter IS NOT NULL AND verse IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
