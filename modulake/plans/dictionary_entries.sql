WITH {dictionary_findings}
SELECT split_part(r.module, '.', 1) AS abr, r.module,
       CASE WHEN list_contains(h.cols, 'topic') THEN r.topic END AS topic,
       CASE WHEN list_contains(h.cols, 'definition') THEN r.definition END AS definition,
       CASE WHEN list_contains(h.cols, 'short_definition') THEN r.short_definition END AS short_definition,
       CASE WHEN list_contains(h.cols, 'lexeme') THEN r.lexeme END AS lexeme,
       CASE WHEN list_contains(h.cols, 'transliteration') THEN r.transliteration END AS transliteration,
       CASE WHEN list_contains(h.cols, 'pronunciation') THEN r.pronunciation END AS pronunciation
FROM dictionary_rows r JOIN d_has h ON h.module = r.module AND h.table_name = 'dictionary'
WHERE r.module IN (SELECT module FROM d_valid)
