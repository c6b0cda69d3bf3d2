WITH ids AS (
  SELECT 'stored_fact' AS table_name, id, count(*) AS n, count(DISTINCT t) AS n_versions
  FROM stored_fact t GROUP BY id
  UNION ALL
  SELECT 'stored_dim_local' AS table_name, id, count(*) AS n, count(DISTINCT t) AS n_versions
  FROM stored_dim_local t GROUP BY id
  UNION ALL
  SELECT 'stored_dim_codes' AS table_name, id, count(*) AS n, count(DISTINCT t) AS n_versions
  FROM stored_dim_codes t GROUP BY id
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS n_null_keys,
       count(id) FILTER (n > 1) AS n_duplicate_keys,
       count(id) FILTER (n_versions > 1) AS n_conflicting_keys,
       n_rows - n_null_keys - count(id) AS n_surplus_rows,
       n_null_keys = 0 AND n_duplicate_keys = 0 AS is_valid
FROM unnest(['stored_fact', 'stored_dim_local', 'stored_dim_codes']) AS t(table_name)
LEFT JOIN ids USING (table_name)
GROUP BY table_name
