SELECT co_municipio, co_uf, co_regiao, count(*) AS n_rows, min(nu_ano_censo) AS first_year,
       max(nu_ano_censo) AS last_year,
       row_number() OVER (PARTITION BY co_municipio
                          ORDER BY count(*) DESC, co_uf, co_regiao) = 1 AS is_main
FROM school_infra
WHERE co_uf IS NOT NULL AND co_municipio IS NOT NULL AND co_regiao IS NOT NULL
GROUP BY co_municipio, co_uf, co_regiao
QUALIFY count(*) OVER (PARTITION BY co_municipio) > 1
