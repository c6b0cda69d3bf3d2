WITH members AS (
  SELECT 'dim_local' AS dimension, id,
         co_uf IS NULL OR co_municipio IS NULL OR co_regiao IS NULL AS has_null_field
  FROM stored_dim_local
  UNION ALL
  SELECT 'dim_' || field_name, id, code IS NULL FROM stored_dim_codes
), uses AS (
  SELECT key_column[4:] AS dimension, key_value AS id
  FROM (SELECT COLUMNS('^id_') FROM stored_fact)
    UNPIVOT INCLUDE NULLS (key_value FOR key_column IN (COLUMNS(*)))
)
SELECT u.dimension, count(*) - count(u.id) AS n_null_keys, count(m.id) AS n_matched,
       count(u.id) - count(m.id) AS n_orphans,
       count(DISTINCT u.id) FILTER (m.id IS NULL) AS n_orphan_ids
FROM uses u LEFT JOIN members m ON m.dimension = u.dimension AND m.id = u.id
GROUP BY u.dimension
