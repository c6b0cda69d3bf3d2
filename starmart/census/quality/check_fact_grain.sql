SELECT co_entidade, nu_ano_censo, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
       count(DISTINCT [*COLUMNS('^(co_uf|co_municipio|co_regiao|tp_|in_|nu_)')]) AS n_versions
FROM school_infra
WHERE co_entidade IS NOT NULL AND nu_ano_censo IS NOT NULL
GROUP BY co_entidade, nu_ano_censo HAVING count(*) > 1
