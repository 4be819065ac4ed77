WITH {bible_findings}
SELECT module, tbl AS table_name, witness, copies FROM b_dup_findings
