WITH schools AS (
  SELECT nu_ano_censo, nu_computador, l.co_regiao, l.co_municipio, i.code AS in_internet,
         CASE d.code WHEN 1 THEN 'Federal' WHEN 2 THEN 'State'
              WHEN 3 THEN 'Municipal' WHEN 4 THEN 'Private' END AS dependency
  FROM stored_fact f
  LEFT JOIN stored_dim_local l ON l.id = f.id_dim_local
  LEFT JOIN stored_dim_codes d
    ON d.field_name = 'tp_dependencia' AND d.id = f.id_dim_tp_dependencia
  LEFT JOIN stored_dim_codes i
    ON i.field_name = 'in_internet' AND i.id = f.id_dim_in_internet
)
SELECT 'latest_year' AS card, NULL::VARCHAR AS item, NULL::VARCHAR AS subitem,
       max(nu_ano_censo)::BIGINT AS figure
FROM schools
UNION ALL SELECT 'total_schools', NULL, NULL, count(*) FROM schools
UNION ALL SELECT 'region_dependency', co_regiao::VARCHAR, dependency, count(*)
          FROM schools GROUP BY 2, 3
UNION ALL SELECT 'region', co_regiao::VARCHAR, NULL, count(*) FROM schools GROUP BY 2
UNION ALL SELECT 'dependency', dependency, NULL, count(*) FROM schools GROUP BY 2
UNION ALL SELECT 'computers', nu_computador::VARCHAR, NULL, count(*) FROM schools GROUP BY 2
UNION ALL SELECT 'internet', in_internet::VARCHAR, NULL, count(*) FROM schools GROUP BY 2
UNION ALL (SELECT 'top_municipalities', co_municipio::VARCHAR, NULL, count(*)
           FROM schools WHERE co_municipio IS NOT NULL GROUP BY co_municipio
           ORDER BY count(*) DESC, co_municipio LIMIT 10)
