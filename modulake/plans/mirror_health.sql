WITH d AS (
  SELECT DISTINCT * FROM download_attempts
), h AS (
  SELECT CASE WHEN contains(url, '://') THEN lower(regexp_extract(url, '://([^/?]*)', 1)) END AS host,
         version, abr, error IS NOT NULL AS failed
  FROM d
)
SELECT host, count(*) AS attempts, count(*) FILTER (WHERE failed) AS failures,
       CAST(count(*) FILTER (WHERE failed) AS DOUBLE) / count(*) AS failure_rate,
       count(DISTINCT struct_pack(v := version, a := abr)) FILTER (WHERE NOT failed) AS archives
FROM h GROUP BY host
