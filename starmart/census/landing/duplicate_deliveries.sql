WITH digests AS (
  SELECT path, census_year, landed_at, sha256(content) AS sha256
  FROM (SELECT * FROM infra_files UNION ALL SELECT * FROM enrolment_files
        UNION ALL SELECT * FROM year_archives)
  WHERE octet_length(content) > 0
)
SELECT path, census_year, sha256,
       first_value(path) OVER (PARTITION BY sha256 ORDER BY landed_at, path) AS original_path,
       count(*) OVER (PARTITION BY sha256) AS n_deliveries
FROM digests
QUALIFY path <> original_path
