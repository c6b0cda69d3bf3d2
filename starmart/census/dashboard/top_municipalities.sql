SELECT (row_number() OVER (ORDER BY count(*) DESC, l.co_municipio))::INT AS position,
       l.co_municipio, count(*) AS n_schools
FROM stored_fact f
JOIN stored_dim_local l ON l.id = f.id_dim_local
WHERE l.co_municipio IS NOT NULL
GROUP BY l.co_municipio
ORDER BY 1 LIMIT 10
