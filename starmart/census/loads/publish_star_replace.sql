SELECT 'fact' AS table_name, count(*) AS n_rows, count(*) AS n_ids,
       NULL::BIGINT AS n_facts, NULL::BIGINT AS n_used
FROM school_infra
UNION ALL
SELECT 'dim_local', count(*), count(*), coalesce(sum(n) FILTER (complete), 0)::BIGINT,
       count(*) FILTER (complete)
FROM (SELECT count(*) AS n,
             co_uf IS NOT NULL AND co_municipio IS NOT NULL AND co_regiao IS NOT NULL AS complete
      FROM school_infra GROUP BY co_uf, co_municipio, co_regiao)
UNION ALL
SELECT 'dim_' || field, count(*), count(*),
       coalesce(sum(n) FILTER (code IS NOT NULL), 0)::BIGINT, count(code)
FROM (SELECT field, code, count(*) AS n
      FROM school_infra UNPIVOT INCLUDE NULLS (code FOR field IN (COLUMNS('^(tp|in)_')))
      GROUP BY ALL)
GROUP BY field
