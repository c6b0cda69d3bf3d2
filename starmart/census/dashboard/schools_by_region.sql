SELECT l.co_regiao, count(*) AS n_schools
FROM stored_fact f
LEFT JOIN stored_dim_local l ON l.id = f.id_dim_local
GROUP BY ALL
