WITH {bible_findings},
w AS (
  SELECT module, row_no,
         max(value) FILTER (WHERE column_name = 'book_number') AS book_number,
         max(value) FILTER (WHERE column_name = 'introduction') AS introduction
  FROM b_cells WHERE table_name = 'introductions' GROUP BY module, row_no
)
SELECT split_part(module, '.', 1) AS abr, WHOLE_INT(book_number) AS book_number, introduction
FROM w WHERE module IN (SELECT module FROM b_valid)
