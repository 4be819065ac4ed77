-- IS_BIBLE(module): NOT contains(module, '.') OR ends_with(module, '.bible')
WITH {bible_findings}
SELECT split_part(module, '.', 1) AS abr, count(*) AS modules, min(module) AS first_module
FROM b_valid GROUP BY 1 HAVING count(*) > 1
