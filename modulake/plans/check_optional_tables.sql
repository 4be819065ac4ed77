SELECT DISTINCT module, table_name FROM schema_columns
WHERE NOT contains(module, '.') AND table_name IN ('books_all', 'introductions', 'stories', 'morphology_indications')
