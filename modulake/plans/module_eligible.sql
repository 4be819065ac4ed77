WITH {bible_findings}
SELECT module, split_part(module, '.', 1) AS abr FROM b_has
WHERE table_name = 'verses' AND module IN (SELECT module FROM b_valid)
