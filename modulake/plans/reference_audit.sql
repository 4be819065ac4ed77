WITH {bible_findings}, {dictionary_findings},
cells AS (
  SELECT module, table_name, row_no,
         max(value) FILTER (WHERE column_name = 'book_number') AS book_number,
         max(value) FILTER (WHERE column_name = 'indication') AS indication,
         max(value) FILTER (WHERE column_name = 'topic') AS topic,
         max(value) FILTER (WHERE column_name = 'strong_number') AS strong_number
  FROM (SELECT module, table_name, row_no, column_name, value FROM b_cells WHERE module IN (SELECT module FROM b_valid)
        UNION ALL SELECT module, table_name, row_no, column_name, value FROM d_cells WHERE module IN (SELECT module FROM d_valid))
  GROUP BY module, table_name, row_no
),
-- Every place that a row names or holds: three numbers or a text.
verses AS (
  SELECT module, WHOLE_INT(book_number) AS b, WHOLE_INT(chapter) AS c, WHOLE_INT(verse) AS v
  FROM verse_rows WHERE module IN (SELECT module FROM b_valid)
),
stories AS (
  SELECT r.module, WHOLE_INT(r.book_number) AS b, WHOLE_INT(r.chapter) AS c, WHOLE_INT(r.verse) AS v
  FROM story_rows r JOIN b_has h ON h.module = r.module AND h.table_name = 'stories' WHERE r.module IN (SELECT module FROM b_valid)
),
books AS (
  SELECT module, WHOLE_INT(book_number) AS b FROM book_rows WHERE table_name = 'books' AND module IN (SELECT module FROM b_valid)
),
topics AS (SELECT module, topic FROM dictionary_rows WHERE module IN (SELECT module FROM d_valid)),
uses AS (
  SELECT module, 'verses' AS from_table, 'books' AS to_table, b, 0 AS c, 0 AS v, '' AS t FROM verses
  UNION ALL SELECT module, 'stories', 'books', b, 0, 0, '' FROM stories
  UNION ALL SELECT module, 'introductions', 'books', WHOLE_INT(book_number), 0, 0, '' FROM cells WHERE table_name = 'introductions'
  UNION ALL SELECT module, 'books', 'verses', b, 0, 0, '' FROM books
  UNION ALL SELECT module, 'stories', 'verses', b, c, v, 'verse' FROM stories
  UNION ALL SELECT module, 'morphology_topics', 'morphology_indications', 0, 0, 0, indication FROM cells WHERE table_name = 'morphology_topics'
  UNION ALL SELECT module, 'morphology_topics', 'dictionary', 0, 0, 0, topic FROM cells WHERE table_name = 'morphology_topics'
  UNION ALL SELECT module, 'cognate_strong_numbers', 'dictionary', 0, 0, 0, strong_number FROM cells WHERE table_name = 'cognate_strong_numbers'
),
held AS (
  SELECT module, 'books' AS to_table, b, 0 AS c, 0 AS v, '' AS t FROM books
  UNION SELECT module, 'verses', b, 0, 0, '' FROM verses
  UNION SELECT module, 'verses', b, c, v, 'verse' FROM verses
  UNION SELECT module, 'morphology_indications', 0, 0, 0, indication FROM cells WHERE table_name = 'morphology_indications'
  UNION SELECT module, 'dictionary', 0, 0, 0, topic FROM topics
),
found AS (
  SELECT u.*, h.module IS NULL AS lost
  FROM uses u LEFT JOIN held h ON (u.module, u.to_table, u.b, u.c, u.v, u.t) = (h.module, h.to_table, h.b, h.c, h.v, h.t)
  WHERE u.b IS NOT NULL AND u.c IS NOT NULL AND u.v IS NOT NULL AND u.t IS NOT NULL
),
per AS (
  SELECT module, from_table, to_table, count(*) AS refs, count(*) FILTER (WHERE lost) AS orphans,
         arg_min(CASE WHEN t = 'verse' AND from_table = 'stories' THEN concat_ws(' ', b, c, v)
                      WHEN from_table IN ('morphology_topics', 'cognate_strong_numbers') THEN t
                      ELSE CAST(b AS VARCHAR) END, (b, c, v, t)) FILTER (WHERE lost) AS first_orphan
  FROM found GROUP BY module, from_table, to_table
)
SELECT module, from_table, to_table, refs, orphans, first_orphan FROM per
