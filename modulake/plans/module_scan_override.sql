WITH s AS (SELECT DISTINCT module, table_name, column_name, declared_type FROM schema_columns),
o AS (SELECT DISTINCT module, table_name, column_name, forced_type FROM type_overrides)
SELECT s.module, s.table_name, s.column_name, coalesce(o.forced_type, s.declared_type) AS effective_type,
       o.forced_type IS NOT NULL AS overridden
FROM s LEFT JOIN o USING (module, table_name, column_name)
