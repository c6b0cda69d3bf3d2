SELECT nu_ano_censo,
       CASE grouping(co_regiao, co_uf, co_municipio) WHEN 0 THEN 'municipality'
            WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'country' END AS area_level,
       co_regiao, co_uf, co_municipio, count(*) AS n_schools,
       sum(nu_salas_existentes)::BIGINT AS n_rooms,
       sum(nu_salas_utilizadas)::BIGINT AS n_rooms_used,
       sum(nu_computador)::BIGINT AS n_computers, sum(nu_funcionarios)::BIGINT AS n_staff
FROM stored_fact f
LEFT JOIN stored_dim_local l ON l.id = f.id_dim_local
GROUP BY nu_ano_censo, ROLLUP (co_regiao, co_uf, co_municipio)
