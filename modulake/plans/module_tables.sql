SELECT DISTINCT s.module, split_part(s.module, '.', 1) AS abr,
       CASE WHEN contains(s.module, '.') THEN string_split(s.module, '.')[-1] ELSE 'bible' END AS mtype,
       s.table_name
FROM schema_columns s
WHERE s.module NOT IN (SELECT module FROM exclusion_list)
