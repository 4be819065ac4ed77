WITH {bible_findings}, {dictionary_findings},
verdicts AS (
  SELECT module, report IS NULL AS valid FROM b_report UNION ALL SELECT module, report IS NULL FROM d_report
), entries AS (SELECT DISTINCT module AS name FROM exclusion_list)
SELECT module AS name, 'listed_valid' AS kind FROM verdicts WHERE valid AND module IN (SELECT name FROM entries)
UNION ALL
SELECT module, 'unlisted_invalid' FROM verdicts WHERE NOT valid AND module NOT IN (SELECT name FROM entries)
UNION ALL
SELECT name, 'unknown_entry' FROM entries WHERE name NOT IN (SELECT module FROM schema_columns)
