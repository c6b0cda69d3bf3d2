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
), newest AS (
  SELECT * FROM starts
  QUALIFY row_number() OVER (PARTITION BY co_entidade ORDER BY nu_ano_censo DESC) = 1
)
SELECT e.record_id, e.co_entidade, e.nu_ano_censo, e.qt_mat_bas, v.nu_ano_censo AS valid_from,
       v.co_municipio AS co_municipio_then, v.tp_dependencia AS tp_dependencia_then,
       n.co_municipio AS co_municipio_now, n.tp_dependencia AS tp_dependencia_now
FROM school_enrolment e
ASOF LEFT JOIN starts v ON e.co_entidade = v.co_entidade AND e.nu_ano_censo >= v.nu_ano_censo
LEFT JOIN newest n ON n.co_entidade = v.co_entidade
