WITH {bible_findings}
SELECT split_part(r.module, '.', 1) AS abr,
       WHOLE_INT(r.book_number) AS book_number, WHOLE_INT(r.chapter) AS chapter, WHOLE_INT(r.verse) AS verse,
       CASE WHEN list_contains(h.cols, 'order_if_several') THEN WHOLE_INT(r.order_if_several) END AS order_if_several,
       CASE WHEN list_contains(h.cols, 'title') THEN r.title END AS title
FROM story_rows r JOIN b_has h ON h.module = r.module AND h.table_name = 'stories'
WHERE r.module IN (SELECT module FROM b_valid)
