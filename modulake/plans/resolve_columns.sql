WITH t AS (
  SELECT module, table_name, list(DISTINCT column_name) AS cols FROM schema_columns GROUP BY module, table_name
), opt(mtype, table_name, column_name, fallback) AS (
  VALUES ('bible', 'books', 'sorting_order', NULL), ('bible', 'books_all', 'title', 'long_name'),
         ('bible', 'books_all', 'sorting_order', NULL), ('bible', 'stories', 'order_if_several', NULL),
         ('bible', 'stories', 'title', NULL), ('dictionary', 'dictionary', 'short_definition', NULL),
         ('dictionary', 'dictionary', 'lexeme', NULL), ('dictionary', 'dictionary', 'transliteration', NULL),
         ('dictionary', 'dictionary', 'pronunciation', NULL),
         ('dictionary', 'words', 'book_number', NULL), ('dictionary', 'words', 'chapter_number', NULL),
         ('dictionary', 'words', 'verse_number', NULL)
)
SELECT t.module, t.table_name, o.column_name,
       CASE WHEN list_contains(t.cols, o.column_name) THEN o.column_name
            WHEN o.fallback IS NOT NULL AND list_contains(t.cols, o.fallback) THEN o.fallback END AS source
FROM t JOIN opt o ON o.table_name = t.table_name
WHERE (o.mtype = 'bible' AND NOT contains(t.module, '.')) OR (o.mtype = 'dictionary' AND ends_with(t.module, '.dictionary'))
