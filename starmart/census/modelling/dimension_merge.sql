SELECT co_uf, co_municipio, co_regiao, id, id AS old_id, false AS is_new FROM stored_dim_local
UNION ALL
SELECT *,
       (SELECT greatest(max(id), -1) FROM stored_dim_local) + row_number() OVER (
         ORDER BY co_uf NULLS FIRST, co_municipio NULLS FIRST, co_regiao NULLS FIRST),
       NULL, true
FROM (SELECT co_uf, co_municipio, co_regiao FROM school_infra
      EXCEPT SELECT co_uf, co_municipio, co_regiao FROM stored_dim_local)
