WITH newest AS (
  SELECT *, min(nu_ano_censo) OVER school AS first_year, max(nu_ano_censo) OVER school AS last_year,
         count(DISTINCT nu_ano_censo) OVER school AS n_years
  FROM school_infra
  WHERE co_entidade IS NOT NULL AND nu_ano_censo IS NOT NULL
  WINDOW school AS (PARTITION BY co_entidade)
  QUALIFY row_number() OVER (PARTITION BY co_entidade
                             ORDER BY nu_ano_censo DESC, reported_at DESC, record_id DESC) = 1
)
SELECT co_entidade, row_number() OVER (ORDER BY co_entidade) - 1 AS id, no_entidade, co_municipio,
       tp_dependencia, tp_localizacao, first_year, last_year, n_years
FROM newest
