WITH {dictionary_findings},
w AS (
  SELECT module, row_no,
         max(value) FILTER (WHERE column_name = 'variation') AS variation,
         max(value) FILTER (WHERE column_name = 'standard_form') AS standard_form,
         max(value) FILTER (WHERE column_name = 'book_number') AS book_number,
         max(value) FILTER (WHERE column_name = 'chapter_number') AS chapter_number,
         max(value) FILTER (WHERE column_name = 'verse_number') AS verse_number
  FROM d_cells WHERE table_name = 'words' GROUP BY module, row_no
)
SELECT split_part(module, '.', 1) AS abr, module, variation, standard_form, WHOLE_INT(book_number) AS book_number, WHOLE_INT(chapter_number) AS chapter_number, WHOLE_INT(verse_number) AS verse_number
FROM w WHERE module IN (SELECT module FROM d_valid)
