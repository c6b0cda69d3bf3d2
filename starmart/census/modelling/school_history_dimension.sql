WITH reports AS (
  SELECT * FROM school_infra
  WHERE co_entidade IS NOT NULL AND nu_ano_censo IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY co_entidade, nu_ano_censo
                             ORDER BY reported_at DESC, record_id DESC) = 1
), starts AS (
  SELECT * FROM reports
  WINDOW years AS (PARTITION BY co_entidade ORDER BY nu_ano_censo)
  QUALIFY row_number() OVER years = 1
       OR no_entidade IS DISTINCT FROM lag(no_entidade) OVER years
       OR co_municipio IS DISTINCT FROM lag(co_municipio) OVER years
       OR tp_dependencia IS DISTINCT FROM lag(tp_dependencia) OVER years
       OR tp_localizacao IS DISTINCT FROM lag(tp_localizacao) OVER years
)
SELECT co_entidade, (row_number() OVER years)::INT AS version_no, no_entidade, co_municipio,
       tp_dependencia, tp_localizacao, nu_ano_censo AS valid_from,
       lead(nu_ano_censo) OVER years AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW years AS (PARTITION BY co_entidade ORDER BY nu_ano_censo)
