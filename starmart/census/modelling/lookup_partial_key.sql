SELECT record_id, coalesce(n, 0) AS n_matches, IF(n = 1, id, NULL) AS id_dim_local
FROM school_infra
LEFT JOIN (SELECT co_uf, co_municipio, count(*) AS n, min(id) AS id
           FROM stored_dim_local GROUP BY ALL) USING (co_uf, co_municipio)
