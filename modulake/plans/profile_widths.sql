WITH {bible_findings}, {dictionary_findings},
t_bible_info AS (
SELECT split_part(r.module, '.', 1) AS abr,
       CASE WHEN list_contains(h.cols, 'name') THEN r.name END AS name,
       CASE WHEN list_contains(h.cols, 'value') THEN r.value END AS value
FROM info_rows r JOIN b_has h ON h.module = r.module AND h.table_name = 'info'
WHERE r.module IN (SELECT module FROM b_valid)
),
t_bible_books AS (
SELECT split_part(r.module, '.', 1) AS abr,
       WHOLE_INT(r.book_number) AS book_number,
       CASE WHEN list_contains(h.cols, 'book_color') THEN r.book_color END AS book_color,
       CASE WHEN list_contains(h.cols, 'short_name') THEN r.short_name END AS short_name,
       CASE WHEN list_contains(h.cols, 'long_name') THEN r.long_name END AS long_name,
       CASE WHEN list_contains(h.cols, 'sorting_order') THEN WHOLE_INT(r.sorting_order) END AS sorting_order
FROM book_rows r JOIN b_has h ON h.module = r.module AND h.table_name = 'books'
WHERE r.table_name = 'books' AND r.module IN (SELECT module FROM b_valid)
),
t_bible_books_all AS (
SELECT split_part(r.module, '.', 1) AS abr,
       WHOLE_INT(r.book_number) AS book_number,
       CASE WHEN list_contains(h.cols, 'book_color') THEN r.book_color END AS book_color,
       CASE WHEN list_contains(h.cols, 'short_name') THEN r.short_name END AS short_name,
       CASE WHEN list_contains(h.cols, 'title') THEN r.title END AS title,
       CASE WHEN list_contains(h.cols, 'long_name') THEN r.long_name END AS long_name,
       CASE WHEN list_contains(h.cols, 'is_present') THEN WHOLE_INT(r.is_present) END AS is_present,
       CASE WHEN list_contains(h.cols, 'sorting_order') THEN WHOLE_INT(r.sorting_order) END AS sorting_order
FROM book_rows r JOIN b_has h ON h.module = r.module AND h.table_name = 'books_all'
WHERE r.table_name = 'books_all' AND r.module IN (SELECT module FROM b_valid)
),
t_bible_verses AS (
SELECT split_part(r.module, '.', 1) AS abr,
       WHOLE_INT(r.book_number) AS book_number, WHOLE_INT(r.chapter) AS chapter, WHOLE_INT(r.verse) AS verse,
       r.text
FROM verse_rows r JOIN b_has h ON h.module = r.module AND h.table_name = 'verses'
WHERE r.module IN (SELECT module FROM b_valid)
),
t_bible_stories AS (
SELECT split_part(r.module, '.', 1) AS abr,
       WHOLE_INT(r.book_number) AS book_number, WHOLE_INT(r.chapter) AS chapter, WHOLE_INT(r.verse) AS verse,
       CASE WHEN list_contains(h.cols, 'order_if_several') THEN WHOLE_INT(r.order_if_several) END AS order_if_several,
       CASE WHEN list_contains(h.cols, 'title') THEN r.title END AS title
FROM story_rows r JOIN b_has h ON h.module = r.module AND h.table_name = 'stories'
WHERE r.module IN (SELECT module FROM b_valid)
),
w_bible_morphology_indications AS (
  SELECT module, row_no,
         max(value) FILTER (WHERE column_name = 'indication') AS indication,
         max(value) FILTER (WHERE column_name = 'applicable_to') AS applicable_to,
         max(value) FILTER (WHERE column_name = 'language') AS language,
         max(value) FILTER (WHERE column_name = 'meaning') AS meaning
  FROM b_cells WHERE table_name = 'morphology_indications' GROUP BY module, row_no
),
t_bible_morphology_indications AS (
SELECT split_part(module, '.', 1) AS abr, indication, applicable_to, language, meaning
FROM w_bible_morphology_indications WHERE module IN (SELECT module FROM b_valid)
),
w_bible_introductions AS (
  SELECT module, row_no,
         max(value) FILTER (WHERE column_name = 'book_number') AS book_number,
         max(value) FILTER (WHERE column_name = 'introduction') AS introduction
  FROM b_cells WHERE table_name = 'introductions' GROUP BY module, row_no
),
t_bible_introductions AS (
SELECT split_part(module, '.', 1) AS abr, WHOLE_INT(book_number) AS book_number, introduction
FROM w_bible_introductions WHERE module IN (SELECT module FROM b_valid)
),
t_dictionary_info AS (
SELECT split_part(r.module, '.', 1) AS abr, r.module,
       CASE WHEN list_contains(h.cols, 'name') THEN r.name END AS name,
       CASE WHEN list_contains(h.cols, 'value') THEN r.value END AS value
FROM info_rows r JOIN d_has h ON h.module = r.module AND h.table_name = 'info'
WHERE r.module IN (SELECT module FROM d_valid)
),
t_dictionary_entries AS (
SELECT split_part(r.module, '.', 1) AS abr, r.module,
       CASE WHEN list_contains(h.cols, 'topic') THEN r.topic END AS topic,
       CASE WHEN list_contains(h.cols, 'definition') THEN r.definition END AS definition,
       CASE WHEN list_contains(h.cols, 'short_definition') THEN r.short_definition END AS short_definition,
       CASE WHEN list_contains(h.cols, 'lexeme') THEN r.lexeme END AS lexeme,
       CASE WHEN list_contains(h.cols, 'transliteration') THEN r.transliteration END AS transliteration,
       CASE WHEN list_contains(h.cols, 'pronunciation') THEN r.pronunciation END AS pronunciation
FROM dictionary_rows r JOIN d_has h ON h.module = r.module AND h.table_name = 'dictionary'
WHERE r.module IN (SELECT module FROM d_valid)
),
w_dictionary_content_fragments AS (
  SELECT module, row_no,
         max(value) FILTER (WHERE column_name = 'id') AS id,
         max(value) FILTER (WHERE column_name = 'fragment') AS fragment
  FROM d_cells WHERE table_name = 'content_fragments' GROUP BY module, row_no
),
t_dictionary_content_fragments AS (
SELECT split_part(module, '.', 1) AS abr, module, id, fragment
FROM w_dictionary_content_fragments WHERE module IN (SELECT module FROM d_valid)
),
w_dictionary_morphology_indications AS (
  SELECT module, row_no,
         max(value) FILTER (WHERE column_name = 'indication') AS indication,
         max(value) FILTER (WHERE column_name = 'applicable_to') AS applicable_to,
         max(value) FILTER (WHERE column_name = 'meaning') AS meaning
  FROM d_cells WHERE table_name = 'morphology_indications' GROUP BY module, row_no
),
t_dictionary_morphology_indications AS (
SELECT split_part(module, '.', 1) AS abr, module, indication, applicable_to, meaning
FROM w_dictionary_morphology_indications WHERE module IN (SELECT module FROM d_valid)
),
w_dictionary_morphology_topics AS (
  SELECT module, row_no,
         max(value) FILTER (WHERE column_name = 'indication') AS indication,
         max(value) FILTER (WHERE column_name = 'topic') AS topic
  FROM d_cells WHERE table_name = 'morphology_topics' GROUP BY module, row_no
),
t_dictionary_morphology_topics AS (
SELECT split_part(module, '.', 1) AS abr, module, indication, topic
FROM w_dictionary_morphology_topics WHERE module IN (SELECT module FROM d_valid)
),
w_dictionary_cognate_strong_numbers AS (
  SELECT module, row_no,
         max(value) FILTER (WHERE column_name = 'group_id') AS group_id,
         max(value) FILTER (WHERE column_name = 'strong_number') AS strong_number
  FROM d_cells WHERE table_name = 'cognate_strong_numbers' GROUP BY module, row_no
),
t_dictionary_cognate_strong_numbers AS (
SELECT split_part(module, '.', 1) AS abr, module, WHOLE_INT(group_id) AS group_id, strong_number
FROM w_dictionary_cognate_strong_numbers WHERE module IN (SELECT module FROM d_valid)
),
w_dictionary_words AS (
  SELECT module, row_no,
         max(value) FILTER (WHERE column_name = 'variation') AS variation,
         max(value) FILTER (WHERE column_name = 'standard_form') AS standard_form,
         max(value) FILTER (WHERE column_name = 'book_number') AS book_number,
         max(value) FILTER (WHERE column_name = 'chapter_number') AS chapter_number,
         max(value) FILTER (WHERE column_name = 'verse_number') AS verse_number
  FROM d_cells WHERE table_name = 'words' GROUP BY module, row_no
),
t_dictionary_words AS (
SELECT split_part(module, '.', 1) AS abr, module, variation, standard_form, WHOLE_INT(book_number) AS book_number, WHOLE_INT(chapter_number) AS chapter_number, WHOLE_INT(verse_number) AS verse_number
FROM w_dictionary_words WHERE module IN (SELECT module FROM d_valid)
),
w_dictionary_words_processing AS (
  SELECT module, row_no,
         max(value) FILTER (WHERE column_name = 'type') AS type,
         max(value) FILTER (WHERE column_name = 'input') AS input,
         max(value) FILTER (WHERE column_name = 'output') AS output
  FROM d_cells WHERE table_name = 'words_processing' GROUP BY module, row_no
),
t_dictionary_words_processing AS (
SELECT split_part(module, '.', 1) AS abr, module, type, input, output
FROM w_dictionary_words_processing WHERE module IN (SELECT module FROM d_valid)
)
SELECT 'bible_info' AS table_name, 'abr' AS column_name, CAST(greatest(coalesce(max(length(abr)), 1), 1) AS INTEGER) AS width FROM t_bible_info
UNION ALL
SELECT 'bible_info' AS table_name, 'name' AS column_name, CAST(greatest(coalesce(max(length(name)), 1), 1) AS INTEGER) AS width FROM t_bible_info
UNION ALL
SELECT 'bible_info' AS table_name, 'value' AS column_name, CAST(greatest(coalesce(max(length(value)), 1), 1) AS INTEGER) AS width FROM t_bible_info
UNION ALL
SELECT 'bible_books' AS table_name, 'abr' AS column_name, CAST(greatest(coalesce(max(length(abr)), 1), 1) AS INTEGER) AS width FROM t_bible_books
UNION ALL
SELECT 'bible_books' AS table_name, 'book_color' AS column_name, CAST(greatest(coalesce(max(length(book_color)), 1), 1) AS INTEGER) AS width FROM t_bible_books
UNION ALL
SELECT 'bible_books' AS table_name, 'short_name' AS column_name, CAST(greatest(coalesce(max(length(short_name)), 1), 1) AS INTEGER) AS width FROM t_bible_books
UNION ALL
SELECT 'bible_books' AS table_name, 'long_name' AS column_name, CAST(greatest(coalesce(max(length(long_name)), 1), 1) AS INTEGER) AS width FROM t_bible_books
UNION ALL
SELECT 'bible_books_all' AS table_name, 'abr' AS column_name, CAST(greatest(coalesce(max(length(abr)), 1), 1) AS INTEGER) AS width FROM t_bible_books_all
UNION ALL
SELECT 'bible_books_all' AS table_name, 'book_color' AS column_name, CAST(greatest(coalesce(max(length(book_color)), 1), 1) AS INTEGER) AS width FROM t_bible_books_all
UNION ALL
SELECT 'bible_books_all' AS table_name, 'short_name' AS column_name, CAST(greatest(coalesce(max(length(short_name)), 1), 1) AS INTEGER) AS width FROM t_bible_books_all
UNION ALL
SELECT 'bible_books_all' AS table_name, 'title' AS column_name, CAST(greatest(coalesce(max(length(title)), 1), 1) AS INTEGER) AS width FROM t_bible_books_all
UNION ALL
SELECT 'bible_books_all' AS table_name, 'long_name' AS column_name, CAST(greatest(coalesce(max(length(long_name)), 1), 1) AS INTEGER) AS width FROM t_bible_books_all
UNION ALL
SELECT 'bible_verses' AS table_name, 'abr' AS column_name, CAST(greatest(coalesce(max(length(abr)), 1), 1) AS INTEGER) AS width FROM t_bible_verses
UNION ALL
SELECT 'bible_verses' AS table_name, 'text' AS column_name, CAST(greatest(coalesce(max(length(text)), 1), 1) AS INTEGER) AS width FROM t_bible_verses
UNION ALL
SELECT 'bible_stories' AS table_name, 'abr' AS column_name, CAST(greatest(coalesce(max(length(abr)), 1), 1) AS INTEGER) AS width FROM t_bible_stories
UNION ALL
SELECT 'bible_stories' AS table_name, 'title' AS column_name, CAST(greatest(coalesce(max(length(title)), 1), 1) AS INTEGER) AS width FROM t_bible_stories
UNION ALL
SELECT 'bible_morphology_indications' AS table_name, 'abr' AS column_name, CAST(greatest(coalesce(max(length(abr)), 1), 1) AS INTEGER) AS width FROM t_bible_morphology_indications
UNION ALL
SELECT 'bible_morphology_indications' AS table_name, 'indication' AS column_name, CAST(greatest(coalesce(max(length(indication)), 1), 1) AS INTEGER) AS width FROM t_bible_morphology_indications
UNION ALL
SELECT 'bible_morphology_indications' AS table_name, 'applicable_to' AS column_name, CAST(greatest(coalesce(max(length(applicable_to)), 1), 1) AS INTEGER) AS width FROM t_bible_morphology_indications
UNION ALL
SELECT 'bible_morphology_indications' AS table_name, 'language' AS column_name, CAST(greatest(coalesce(max(length(language)), 1), 1) AS INTEGER) AS width FROM t_bible_morphology_indications
UNION ALL
SELECT 'bible_morphology_indications' AS table_name, 'meaning' AS column_name, CAST(greatest(coalesce(max(length(meaning)), 1), 1) AS INTEGER) AS width FROM t_bible_morphology_indications
UNION ALL
SELECT 'bible_introductions' AS table_name, 'abr' AS column_name, CAST(greatest(coalesce(max(length(abr)), 1), 1) AS INTEGER) AS width FROM t_bible_introductions
UNION ALL
SELECT 'bible_introductions' AS table_name, 'introduction' AS column_name, CAST(greatest(coalesce(max(length(introduction)), 1), 1) AS INTEGER) AS width FROM t_bible_introductions
UNION ALL
SELECT 'dictionary_info' AS table_name, 'abr' AS column_name, CAST(greatest(coalesce(max(length(abr)), 1), 1) AS INTEGER) AS width FROM t_dictionary_info
UNION ALL
SELECT 'dictionary_info' AS table_name, 'module' AS column_name, CAST(greatest(coalesce(max(length(module)), 1), 1) AS INTEGER) AS width FROM t_dictionary_info
UNION ALL
SELECT 'dictionary_info' AS table_name, 'name' AS column_name, CAST(greatest(coalesce(max(length(name)), 1), 1) AS INTEGER) AS width FROM t_dictionary_info
UNION ALL
SELECT 'dictionary_info' AS table_name, 'value' AS column_name, CAST(greatest(coalesce(max(length(value)), 1), 1) AS INTEGER) AS width FROM t_dictionary_info
UNION ALL
SELECT 'dictionary_entries' AS table_name, 'abr' AS column_name, CAST(greatest(coalesce(max(length(abr)), 1), 1) AS INTEGER) AS width FROM t_dictionary_entries
UNION ALL
SELECT 'dictionary_entries' AS table_name, 'module' AS column_name, CAST(greatest(coalesce(max(length(module)), 1), 1) AS INTEGER) AS width FROM t_dictionary_entries
UNION ALL
SELECT 'dictionary_entries' AS table_name, 'topic' AS column_name, CAST(greatest(coalesce(max(length(topic)), 1), 1) AS INTEGER) AS width FROM t_dictionary_entries
UNION ALL
SELECT 'dictionary_entries' AS table_name, 'definition' AS column_name, CAST(greatest(coalesce(max(length(definition)), 1), 1) AS INTEGER) AS width FROM t_dictionary_entries
UNION ALL
SELECT 'dictionary_entries' AS table_name, 'short_definition' AS column_name, CAST(greatest(coalesce(max(length(short_definition)), 1), 1) AS INTEGER) AS width FROM t_dictionary_entries
UNION ALL
SELECT 'dictionary_entries' AS table_name, 'lexeme' AS column_name, CAST(greatest(coalesce(max(length(lexeme)), 1), 1) AS INTEGER) AS width FROM t_dictionary_entries
UNION ALL
SELECT 'dictionary_entries' AS table_name, 'transliteration' AS column_name, CAST(greatest(coalesce(max(length(transliteration)), 1), 1) AS INTEGER) AS width FROM t_dictionary_entries
UNION ALL
SELECT 'dictionary_entries' AS table_name, 'pronunciation' AS column_name, CAST(greatest(coalesce(max(length(pronunciation)), 1), 1) AS INTEGER) AS width FROM t_dictionary_entries
UNION ALL
SELECT 'dictionary_content_fragments' AS table_name, 'abr' AS column_name, CAST(greatest(coalesce(max(length(abr)), 1), 1) AS INTEGER) AS width FROM t_dictionary_content_fragments
UNION ALL
SELECT 'dictionary_content_fragments' AS table_name, 'module' AS column_name, CAST(greatest(coalesce(max(length(module)), 1), 1) AS INTEGER) AS width FROM t_dictionary_content_fragments
UNION ALL
SELECT 'dictionary_content_fragments' AS table_name, 'id' AS column_name, CAST(greatest(coalesce(max(length(id)), 1), 1) AS INTEGER) AS width FROM t_dictionary_content_fragments
UNION ALL
SELECT 'dictionary_content_fragments' AS table_name, 'fragment' AS column_name, CAST(greatest(coalesce(max(length(fragment)), 1), 1) AS INTEGER) AS width FROM t_dictionary_content_fragments
UNION ALL
SELECT 'dictionary_morphology_indications' AS table_name, 'abr' AS column_name, CAST(greatest(coalesce(max(length(abr)), 1), 1) AS INTEGER) AS width FROM t_dictionary_morphology_indications
UNION ALL
SELECT 'dictionary_morphology_indications' AS table_name, 'module' AS column_name, CAST(greatest(coalesce(max(length(module)), 1), 1) AS INTEGER) AS width FROM t_dictionary_morphology_indications
UNION ALL
SELECT 'dictionary_morphology_indications' AS table_name, 'indication' AS column_name, CAST(greatest(coalesce(max(length(indication)), 1), 1) AS INTEGER) AS width FROM t_dictionary_morphology_indications
UNION ALL
SELECT 'dictionary_morphology_indications' AS table_name, 'applicable_to' AS column_name, CAST(greatest(coalesce(max(length(applicable_to)), 1), 1) AS INTEGER) AS width FROM t_dictionary_morphology_indications
UNION ALL
SELECT 'dictionary_morphology_indications' AS table_name, 'meaning' AS column_name, CAST(greatest(coalesce(max(length(meaning)), 1), 1) AS INTEGER) AS width FROM t_dictionary_morphology_indications
UNION ALL
SELECT 'dictionary_morphology_topics' AS table_name, 'abr' AS column_name, CAST(greatest(coalesce(max(length(abr)), 1), 1) AS INTEGER) AS width FROM t_dictionary_morphology_topics
UNION ALL
SELECT 'dictionary_morphology_topics' AS table_name, 'module' AS column_name, CAST(greatest(coalesce(max(length(module)), 1), 1) AS INTEGER) AS width FROM t_dictionary_morphology_topics
UNION ALL
SELECT 'dictionary_morphology_topics' AS table_name, 'indication' AS column_name, CAST(greatest(coalesce(max(length(indication)), 1), 1) AS INTEGER) AS width FROM t_dictionary_morphology_topics
UNION ALL
SELECT 'dictionary_morphology_topics' AS table_name, 'topic' AS column_name, CAST(greatest(coalesce(max(length(topic)), 1), 1) AS INTEGER) AS width FROM t_dictionary_morphology_topics
UNION ALL
SELECT 'dictionary_cognate_strong_numbers' AS table_name, 'abr' AS column_name, CAST(greatest(coalesce(max(length(abr)), 1), 1) AS INTEGER) AS width FROM t_dictionary_cognate_strong_numbers
UNION ALL
SELECT 'dictionary_cognate_strong_numbers' AS table_name, 'module' AS column_name, CAST(greatest(coalesce(max(length(module)), 1), 1) AS INTEGER) AS width FROM t_dictionary_cognate_strong_numbers
UNION ALL
SELECT 'dictionary_cognate_strong_numbers' AS table_name, 'strong_number' AS column_name, CAST(greatest(coalesce(max(length(strong_number)), 1), 1) AS INTEGER) AS width FROM t_dictionary_cognate_strong_numbers
UNION ALL
SELECT 'dictionary_words' AS table_name, 'abr' AS column_name, CAST(greatest(coalesce(max(length(abr)), 1), 1) AS INTEGER) AS width FROM t_dictionary_words
UNION ALL
SELECT 'dictionary_words' AS table_name, 'module' AS column_name, CAST(greatest(coalesce(max(length(module)), 1), 1) AS INTEGER) AS width FROM t_dictionary_words
UNION ALL
SELECT 'dictionary_words' AS table_name, 'variation' AS column_name, CAST(greatest(coalesce(max(length(variation)), 1), 1) AS INTEGER) AS width FROM t_dictionary_words
UNION ALL
SELECT 'dictionary_words' AS table_name, 'standard_form' AS column_name, CAST(greatest(coalesce(max(length(standard_form)), 1), 1) AS INTEGER) AS width FROM t_dictionary_words
UNION ALL
SELECT 'dictionary_words_processing' AS table_name, 'abr' AS column_name, CAST(greatest(coalesce(max(length(abr)), 1), 1) AS INTEGER) AS width FROM t_dictionary_words_processing
UNION ALL
SELECT 'dictionary_words_processing' AS table_name, 'module' AS column_name, CAST(greatest(coalesce(max(length(module)), 1), 1) AS INTEGER) AS width FROM t_dictionary_words_processing
UNION ALL
SELECT 'dictionary_words_processing' AS table_name, 'type' AS column_name, CAST(greatest(coalesce(max(length(type)), 1), 1) AS INTEGER) AS width FROM t_dictionary_words_processing
UNION ALL
SELECT 'dictionary_words_processing' AS table_name, 'input' AS column_name, CAST(greatest(coalesce(max(length(input)), 1), 1) AS INTEGER) AS width FROM t_dictionary_words_processing
UNION ALL
SELECT 'dictionary_words_processing' AS table_name, 'output' AS column_name, CAST(greatest(coalesce(max(length(output)), 1), 1) AS INTEGER) AS width FROM t_dictionary_words_processing
