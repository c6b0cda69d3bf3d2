WITH classed AS (
  SELECT *, co_uf IS NOT NULL AND co_municipio IS NOT NULL AND co_regiao IS NOT NULL AS complete,
         EXISTS (SELECT 1 FROM stored_dim_local l
                 WHERE l.co_uf = s.co_uf AND l.co_municipio = s.co_municipio
                   AND l.co_regiao = s.co_regiao) AS resolved
  FROM school_infra s
)
SELECT nu_ano_censo, co_regiao, count(*) AS n_source, count(*) FILTER (resolved) AS n_resolved,
       count(*) FILTER (NOT complete) AS n_incomplete,
       count(*) FILTER (complete AND NOT resolved) AS n_unknown,
       coalesce(sum(nu_salas_existentes), 0)::BIGINT AS rooms_source,
       coalesce(sum(nu_salas_existentes) FILTER (resolved), 0)::BIGINT AS rooms_resolved
FROM classed GROUP BY ALL
