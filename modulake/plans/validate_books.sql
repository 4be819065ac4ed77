WITH {bible_findings}
SELECT m.module, f.msg IS NULL AS passed, f.msg AS message
FROM (SELECT module FROM b_mods) m LEFT JOIN (SELECT module, msg FROM b_first WHERE tbl = 'books') f USING (module)
