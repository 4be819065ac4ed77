WITH d AS (SELECT DISTINCT * FROM download_attempts)
SELECT version, abr, bool_or(error IS NULL) AS downloaded,
       CASE WHEN bool_or(error IS NULL) THEN NULL
            ELSE string_agg(error, '' ORDER BY attempt_no, attempt_id) END AS errors,
       count(*) AS attempts
FROM d GROUP BY version, abr
