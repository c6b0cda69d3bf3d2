WITH RECURSIVE links AS (
  SELECT co_entidade AS a, co_entidade_anterior AS b FROM school_infra
  UNION SELECT co_entidade_anterior, co_entidade FROM school_infra
), reached AS (
  SELECT DISTINCT a AS code, a AS origin FROM links WHERE a IS NOT NULL
  UNION SELECT b, origin FROM reached JOIN links ON a = code WHERE origin < b
)
SELECT code AS co_entidade, min(origin) AS lineage_key,
       count(*) OVER (PARTITION BY min(origin)) AS n_codes
FROM reached GROUP BY code
