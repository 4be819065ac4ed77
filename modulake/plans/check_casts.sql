WITH {bible_findings}
SELECT module, tbl AS table_name, col AS column_name, bad_values, example FROM b_casts
