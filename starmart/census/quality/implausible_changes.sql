WITH reports AS (
  SELECT * FROM school_infra
  WHERE co_entidade IS NOT NULL AND nu_ano_censo IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY co_entidade, nu_ano_censo
                             ORDER BY reported_at DESC, record_id DESC) = 1
), counts AS (
  SELECT co_entidade, nu_ano_censo, field_name, v
  FROM reports UNPIVOT (v FOR field_name IN (COLUMNS('^nu_(salas|comp|func)')))
  WHERE v > 0
)
SELECT b.co_entidade, b.nu_ano_censo, b.field_name, a.v AS old_value, b.v AS new_value
FROM counts a
JOIN counts b ON a.co_entidade = b.co_entidade AND a.field_name = b.field_name
             AND a.nu_ano_censo::BIGINT + 1 = b.nu_ano_censo
WHERE (a.v // b.v >= 10 OR b.v // a.v >= 10) AND abs(a.v - b.v) >= 50
