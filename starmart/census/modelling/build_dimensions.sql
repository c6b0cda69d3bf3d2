WITH members AS (
  SELECT DISTINCT 'dim_local' AS dimension, no_uf, sg_uf, co_uf::VARCHAR AS co_uf, no_municipio,
         co_municipio::VARCHAR AS co_municipio, NULL::INT AS code
  FROM school_enrolment
  UNION ALL
  SELECT DISTINCT 'dim_' || field, NULL, NULL, NULL, NULL, NULL, code
  FROM school_enrolment UNPIVOT INCLUDE NULLS (code FOR field IN (COLUMNS('^(tp|in)_')))
)
SELECT *, row_number() OVER (
         PARTITION BY dimension
         ORDER BY no_uf NULLS FIRST, sg_uf NULLS FIRST, co_uf NULLS FIRST,
                  no_municipio NULLS FIRST, co_municipio NULLS FIRST, code NULLS FIRST) - 1 AS id
FROM members
