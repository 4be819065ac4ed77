WITH {bible_findings}
SELECT module, report IS NULL AS valid, report AS validation_error FROM b_report
