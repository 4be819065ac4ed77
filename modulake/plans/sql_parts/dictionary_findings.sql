d_sc AS (
  SELECT DISTINCT module, table_name, column_name FROM schema_columns WHERE ends_with(module, '.dictionary')
),
d_mods AS (SELECT DISTINCT module FROM d_sc),
d_has AS (SELECT module, table_name, list(column_name) AS cols FROM d_sc GROUP BY module, table_name),
d_spec(tbl, ord, required) AS (
  VALUES ('info', 0, TRUE), ('dictionary', 1, TRUE), ('content_fragments', 2, FALSE),
         ('morphology_indications', 3, FALSE), ('morphology_topics', 4, FALSE),
         ('cognate_strong_numbers', 5, FALSE), ('words', 6, FALSE), ('words_processing', 7, FALSE)
),
d_must(tbl, col, pos) AS (
  VALUES ('info', 'name', 1), ('info', 'value', 2), ('dictionary', 'topic', 1), ('dictionary', 'definition', 2),
         ('content_fragments', 'id', 1), ('content_fragments', 'fragment', 2),
         ('morphology_indications', 'indication', 1), ('morphology_indications', 'applicable_to', 2),
         ('morphology_indications', 'meaning', 3),
         ('morphology_topics', 'indication', 1), ('morphology_topics', 'topic', 2),
         ('cognate_strong_numbers', 'group_id', 1), ('cognate_strong_numbers', 'strong_number', 2),
         ('words', 'variation', 1), ('words', 'standard_form', 2),
         ('words_processing', 'type', 1), ('words_processing', 'input', 2), ('words_processing', 'output', 3)
),
d_missing AS (
  SELECT m.module, s.tbl, s.ord, 0 AS rnk, 0 AS sub, CAST(NULL AS VARCHAR) AS col, 'table ' || s.tbl || ' is missing' AS msg
  FROM d_mods m CROSS JOIN d_spec s
  WHERE s.required AND NOT EXISTS (SELECT 1 FROM d_has h WHERE h.module = m.module AND h.table_name = s.tbl)
  UNION ALL
  SELECT h.module, s.tbl, s.ord, 0, mu.pos, mu.col, 'column ' || s.tbl || '.' || mu.col || ' is missing'
  FROM d_has h JOIN d_spec s ON s.tbl = h.table_name JOIN d_must mu ON mu.tbl = s.tbl
  WHERE NOT list_contains(h.cols, mu.col)
),
d_info AS (
  SELECT r.module, CASE WHEN list_contains(h.cols, 'name') THEN r.name END AS name
  FROM info_rows r JOIN d_has h ON h.module = r.module AND h.table_name = 'info'
),
d_entries AS (
  SELECT r.module, CASE WHEN list_contains(h.cols, 'topic') THEN r.topic END AS topic
  FROM dictionary_rows r JOIN d_has h ON h.module = r.module AND h.table_name = 'dictionary'
),
d_cells AS (
  SELECT c.module, c.table_name, c.row_no, c.column_name, c.value
  FROM (SELECT DISTINCT module, table_name, row_no, column_name, value FROM cell_rows) c
  JOIN d_has h ON h.module = c.module AND h.table_name = c.table_name
  WHERE list_contains(h.cols, c.column_name)
),
d_wide AS (
  SELECT module, table_name, row_no,
         max(value) FILTER (WHERE column_name = 'id') AS id,
         max(value) FILTER (WHERE column_name = 'indication') AS indication,
         max(value) FILTER (WHERE column_name = 'applicable_to') AS applicable_to,
         max(value) FILTER (WHERE column_name = 'topic') AS topic,
         max(value) FILTER (WHERE column_name = 'group_id') AS group_id,
         max(value) FILTER (WHERE column_name = 'strong_number') AS strong_number,
         max(value) FILTER (WHERE column_name = 'book_number') AS book_number,
         max(value) FILTER (WHERE column_name = 'chapter_number') AS chapter_number,
         max(value) FILTER (WHERE column_name = 'verse_number') AS verse_number,
         max(value) FILTER (WHERE column_name = 'type') AS type,
         max(value) FILTER (WHERE column_name = 'input') AS input
  FROM d_cells GROUP BY module, table_name, row_no
),
d_intvals AS (
  SELECT module, table_name AS tbl, 'group_id' AS col, 0 AS sub, group_id AS raw FROM d_wide WHERE table_name = 'cognate_strong_numbers'
  UNION ALL SELECT module, 'words', 'book_number', 0, book_number FROM d_wide WHERE table_name = 'words'
  UNION ALL SELECT module, 'words', 'chapter_number', 1, chapter_number FROM d_wide WHERE table_name = 'words'
  UNION ALL SELECT module, 'words', 'verse_number', 2, verse_number FROM d_wide WHERE table_name = 'words'
),
d_casts AS (
  SELECT i.module, i.tbl, s.ord, 1 AS rnk, i.sub, i.col, count(*) AS bad_values, min(i.raw) AS example,
         'invalid integer in ' || i.tbl || '.' || i.col || ': ''' || min(i.raw) || '''' AS msg
  FROM d_intvals i JOIN d_spec s ON s.tbl = i.tbl
  WHERE i.raw IS NOT NULL AND WHOLE_INT(i.raw) IS NULL
  GROUP BY i.module, i.tbl, s.ord, i.sub, i.col
),
d_keys AS (
  SELECT module, 'info' AS tbl, CAST(NULL AS INTEGER) AS g, [name] AS tk FROM d_info
  UNION ALL SELECT module, 'dictionary', NULL, [topic] FROM d_entries
  UNION ALL SELECT module, 'content_fragments', NULL, [id] FROM d_wide WHERE table_name = 'content_fragments'
  UNION ALL SELECT module, 'morphology_indications', NULL, [indication, applicable_to] FROM d_wide WHERE table_name = 'morphology_indications'
  UNION ALL SELECT module, 'morphology_topics', NULL, [indication, topic] FROM d_wide WHERE table_name = 'morphology_topics'
  UNION ALL SELECT module, 'words_processing', NULL, [type, input] FROM d_wide WHERE table_name = 'words_processing'
  UNION ALL SELECT module, 'cognate_strong_numbers', WHOLE_INT(group_id), [strong_number] FROM d_wide WHERE table_name = 'cognate_strong_numbers'
),
d_keygroups AS (
  SELECT module, tbl, g, tk, count(*) AS copies FROM d_keys
  WHERE len(list_filter(tk, lambda x: x IS NULL)) = 0 AND (tbl <> 'cognate_strong_numbers' OR g IS NOT NULL)
  GROUP BY module, tbl, g, tk HAVING count(*) > 1
),
d_dup_findings AS (
  SELECT k.module, k.tbl, s.ord, 2 AS rnk, 0 AS sub, CAST(NULL AS VARCHAR) AS col,
         arg_min(concat_ws(' ', CAST(k.g AS VARCHAR), array_to_string(k.tk, ' ')), struct_pack(g := k.g, t := k.tk)) AS witness,
         arg_min(k.copies, struct_pack(g := k.g, t := k.tk)) AS copies
  FROM d_keygroups k JOIN d_spec s ON s.tbl = k.tbl
  GROUP BY k.module, k.tbl, s.ord
),
d_findings AS (
  SELECT module, tbl, ord, rnk, sub, msg FROM d_missing
  UNION ALL SELECT module, tbl, ord, rnk, sub, msg FROM d_casts
  UNION ALL SELECT module, tbl, ord, rnk, sub, 'Not unique ' || tbl || ': ' || witness FROM d_dup_findings
),
d_first AS (
  SELECT module, tbl, ord, arg_min(msg, [rnk, sub]) AS msg FROM d_findings GROUP BY module, tbl, ord
),
d_report AS (
  SELECT m.module, r.report FROM d_mods m LEFT JOIN (
    SELECT module, string_agg(chr(10) || '----- ' || tbl || ' ------' || chr(10) || msg, '' ORDER BY ord) AS report
    FROM d_first GROUP BY module
  ) r USING (module)
),
d_valid AS (SELECT module FROM d_report WHERE report IS NULL)
