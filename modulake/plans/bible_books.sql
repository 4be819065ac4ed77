WITH {bible_findings}
SELECT split_part(r.module, '.', 1) AS abr,
       WHOLE_INT(r.book_number) AS book_number,
       CASE WHEN list_contains(h.cols, 'book_color') THEN r.book_color END AS book_color,
       CASE WHEN list_contains(h.cols, 'short_name') THEN r.short_name END AS short_name,
       CASE WHEN list_contains(h.cols, 'long_name') THEN r.long_name END AS long_name,
       CASE WHEN list_contains(h.cols, 'sorting_order') THEN WHOLE_INT(r.sorting_order) END AS sorting_order
FROM book_rows r JOIN b_has h ON h.module = r.module AND h.table_name = 'books'
WHERE r.table_name = 'books' AND r.module IN (SELECT module FROM b_valid)
