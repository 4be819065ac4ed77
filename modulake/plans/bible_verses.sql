WITH {bible_findings}
SELECT split_part(r.module, '.', 1) AS abr,
       WHOLE_INT(r.book_number) AS book_number, WHOLE_INT(r.chapter) AS chapter, WHOLE_INT(r.verse) AS verse,
       r.text
FROM verse_rows r JOIN b_has h ON h.module = r.module AND h.table_name = 'verses'
WHERE r.module IN (SELECT module FROM b_valid)
