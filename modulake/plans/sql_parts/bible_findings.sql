b_sc AS (
  SELECT DISTINCT module, table_name, column_name FROM schema_columns WHERE IS_BIBLE(module)
),
b_mods AS (SELECT DISTINCT module FROM b_sc),
b_has AS (SELECT module, table_name, list(column_name) AS cols FROM b_sc GROUP BY module, table_name),
b_spec(tbl, ord, required) AS (
  VALUES ('info', 0, TRUE), ('books', 1, TRUE), ('books_all', 2, FALSE), ('verses', 3, TRUE),
         ('introductions', 4, FALSE), ('stories', 5, FALSE), ('morphology_indications', 6, FALSE)
),
b_must(tbl, col, pos) AS (
  VALUES ('info', 'name', 1), ('info', 'value', 2),
         ('books', 'book_number', 1), ('books', 'book_color', 2), ('books', 'short_name', 3), ('books', 'long_name', 4),
         ('books_all', 'book_number', 1), ('books_all', 'book_color', 2), ('books_all', 'short_name', 3),
         ('books_all', 'long_name', 4), ('books_all', 'is_present', 5),
         ('verses', 'book_number', 1), ('verses', 'chapter', 2), ('verses', 'verse', 3), ('verses', 'text', 4),
         ('introductions', 'book_number', 1), ('introductions', 'introduction', 2),
         ('stories', 'book_number', 1), ('stories', 'chapter', 2), ('stories', 'verse', 3),
         ('morphology_indications', 'indication', 1), ('morphology_indications', 'applicable_to', 2),
         ('morphology_indications', 'language', 3), ('morphology_indications', 'meaning', 4)
),
b_missing AS (
  SELECT m.module, s.tbl, s.ord, 0 AS rnk, 0 AS sub, CAST(NULL AS VARCHAR) AS col, 'table ' || s.tbl || ' is missing' AS msg
  FROM b_mods m CROSS JOIN b_spec s
  WHERE s.required AND NOT EXISTS (SELECT 1 FROM b_has h WHERE h.module = m.module AND h.table_name = s.tbl)
  UNION ALL
  SELECT h.module, s.tbl, s.ord, 0, mu.pos, mu.col, 'column ' || s.tbl || '.' || mu.col || ' is missing'
  FROM b_has h JOIN b_spec s ON s.tbl = h.table_name JOIN b_must mu ON mu.tbl = s.tbl
  WHERE NOT list_contains(h.cols, mu.col)
),
b_books AS (
  SELECT r.module, r.table_name,
         CASE WHEN list_contains(h.cols, 'book_number') THEN r.book_number END AS book_number,
         CASE WHEN list_contains(h.cols, 'is_present') THEN r.is_present END AS is_present,
         CASE WHEN list_contains(h.cols, 'sorting_order') THEN r.sorting_order END AS sorting_order
  FROM book_rows r JOIN b_has h ON h.module = r.module AND h.table_name = r.table_name
  WHERE r.table_name IN ('books', 'books_all')
),
b_verses AS (
  SELECT r.module,
         CASE WHEN list_contains(h.cols, 'book_number') THEN r.book_number END AS book_number,
         CASE WHEN list_contains(h.cols, 'chapter') THEN r.chapter END AS chapter,
         CASE WHEN list_contains(h.cols, 'verse') THEN r.verse END AS verse
  FROM verse_rows r JOIN b_has h ON h.module = r.module AND h.table_name = 'verses'
),
b_stories AS (
  SELECT r.module,
         CASE WHEN list_contains(h.cols, 'book_number') THEN r.book_number END AS book_number,
         CASE WHEN list_contains(h.cols, 'chapter') THEN r.chapter END AS chapter,
         CASE WHEN list_contains(h.cols, 'verse') THEN r.verse END AS verse,
         CASE WHEN list_contains(h.cols, 'order_if_several') THEN r.order_if_several END AS order_if_several
  FROM story_rows r JOIN b_has h ON h.module = r.module AND h.table_name = 'stories'
),
b_info AS (
  SELECT r.module, CASE WHEN list_contains(h.cols, 'name') THEN r.name END AS name
  FROM info_rows r JOIN b_has h ON h.module = r.module AND h.table_name = 'info'
),
b_cells AS (
  SELECT c.module, c.table_name, c.row_no, c.column_name, c.value
  FROM (SELECT DISTINCT module, table_name, row_no, column_name, value FROM cell_rows
        WHERE table_name IN ('introductions', 'morphology_indications')) c
  JOIN b_has h ON h.module = c.module AND h.table_name = c.table_name
  WHERE list_contains(h.cols, c.column_name)
),
b_intro AS (
  SELECT module, row_no, max(value) FILTER (WHERE column_name = 'book_number') AS book_number
  FROM b_cells WHERE table_name = 'introductions' GROUP BY module, row_no
),
b_morph AS (
  SELECT module, row_no,
         max(value) FILTER (WHERE column_name = 'indication') AS indication,
         max(value) FILTER (WHERE column_name = 'applicable_to') AS applicable_to,
         max(value) FILTER (WHERE column_name = 'language') AS language
  FROM b_cells WHERE table_name = 'morphology_indications' GROUP BY module, row_no
),
b_intvals AS (
  SELECT module, table_name AS tbl, 'book_number' AS col, 0 AS sub, book_number AS raw FROM b_books
  UNION ALL SELECT module, 'books_all', 'is_present', 1, is_present FROM b_books WHERE table_name = 'books_all'
  UNION ALL SELECT module, table_name, 'sorting_order', CASE WHEN table_name = 'books' THEN 1 ELSE 2 END, sorting_order FROM b_books
  UNION ALL SELECT module, 'verses', 'book_number', 0, book_number FROM b_verses
  UNION ALL SELECT module, 'verses', 'chapter', 1, chapter FROM b_verses
  UNION ALL SELECT module, 'verses', 'verse', 2, verse FROM b_verses
  UNION ALL SELECT module, 'introductions', 'book_number', 0, book_number FROM b_intro
  UNION ALL SELECT module, 'stories', 'book_number', 0, book_number FROM b_stories
  UNION ALL SELECT module, 'stories', 'chapter', 1, chapter FROM b_stories
  UNION ALL SELECT module, 'stories', 'verse', 2, verse FROM b_stories
  UNION ALL SELECT module, 'stories', 'order_if_several', 3, order_if_several FROM b_stories
),
b_casts AS (
  SELECT i.module, i.tbl, s.ord, 1 AS rnk, i.sub, i.col, count(*) AS bad_values, min(i.raw) AS example,
         'invalid integer in ' || i.tbl || '.' || i.col || ': ''' || min(i.raw) || '''' AS msg
  FROM b_intvals i JOIN b_spec s ON s.tbl = i.tbl
  WHERE i.raw IS NOT NULL AND WHOLE_INT(i.raw) IS NULL
  GROUP BY i.module, i.tbl, s.ord, i.sub, i.col
),
b_keys AS (
  SELECT module, table_name AS tbl, [WHOLE_INT(book_number)] AS ik, CAST(NULL AS VARCHAR[]) AS tk FROM b_books
  UNION ALL
  SELECT module, 'verses', [WHOLE_INT(book_number), WHOLE_INT(chapter), WHOLE_INT(verse)], NULL FROM b_verses
  UNION ALL
  SELECT module, 'introductions', [WHOLE_INT(book_number)], NULL FROM b_intro
  UNION ALL
  SELECT module, 'stories', [WHOLE_INT(book_number), WHOLE_INT(chapter), WHOLE_INT(verse), WHOLE_INT(order_if_several)], NULL
  FROM b_stories
  UNION ALL
  SELECT module, 'info', NULL, [name] FROM b_info
  UNION ALL
  SELECT module, 'morphology_indications', NULL, [indication, applicable_to, language] FROM b_morph
),
b_keygroups AS (
  SELECT module, tbl, ik, tk, count(*) AS copies FROM b_keys
  WHERE (ik IS NOT NULL AND len(list_filter(ik, lambda x: x IS NULL)) = 0)
     OR (tk IS NOT NULL AND len(list_filter(tk, lambda x: x IS NULL)) = 0)
  GROUP BY module, tbl, ik, tk HAVING count(*) > 1
),
b_dup_findings AS (
  SELECT g.module, g.tbl, s.ord, 2 AS rnk, 0 AS sub, CAST(NULL AS VARCHAR) AS col,
         coalesce(arg_min(array_to_string(list_transform(g.ik, lambda x: x::VARCHAR), ' '), g.ik),
                  arg_min(array_to_string(g.tk, ' '), g.tk)) AS witness,
         coalesce(arg_min(g.copies, g.ik), arg_min(g.copies, g.tk)) AS copies
  FROM b_keygroups g JOIN b_spec s ON s.tbl = g.tbl
  GROUP BY g.module, g.tbl, s.ord
),
b_findings AS (
  SELECT module, tbl, ord, rnk, sub, msg FROM b_missing
  UNION ALL SELECT module, tbl, ord, rnk, sub, msg FROM b_casts
  UNION ALL SELECT module, tbl, ord, rnk, sub, 'Not unique ' || tbl || ': ' || witness FROM b_dup_findings
),
b_first AS (
  SELECT module, tbl, ord, arg_min(msg, [rnk, sub]) AS msg FROM b_findings GROUP BY module, tbl, ord
),
b_report AS (
  SELECT m.module, r.report FROM b_mods m LEFT JOIN (
    SELECT module, string_agg(chr(10) || '----- ' || tbl || ' ------' || chr(10) || msg, '' ORDER BY ord) AS report
    FROM b_first GROUP BY module
  ) r USING (module)
),
b_valid AS (SELECT module FROM b_report WHERE report IS NULL)
