WITH RECURSIVE places AS (
  SELECT DISTINCT co_entidade, co_municipio FROM school_infra
  WHERE co_entidade IS NOT NULL AND co_municipio IS NOT NULL
), links AS (
  SELECT DISTINCT x.co_municipio AS a, y.co_municipio AS b
  FROM places x JOIN places y USING (co_entidade)
), reached AS (
  SELECT DISTINCT a AS co_municipio, a AS origin FROM links
  UNION SELECT b, origin FROM reached JOIN links ON a = co_municipio WHERE origin < b
), areas AS (
  SELECT co_municipio, min(origin) AS area_key FROM reached GROUP BY co_municipio
), sizes AS (
  SELECT area_key, count(DISTINCT co_municipio) AS n_municipalities,
         count(DISTINCT co_entidade) AS n_schools
  FROM areas JOIN places USING (co_municipio) GROUP BY area_key
)
SELECT * FROM areas JOIN sizes USING (area_key)
