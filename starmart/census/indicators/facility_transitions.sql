WITH reports AS (
  SELECT * FROM school_infra
  WHERE co_entidade IS NOT NULL AND nu_ano_censo IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY co_entidade, nu_ano_censo
                             ORDER BY reported_at DESC, record_id DESC) = 1
), flags AS (
  SELECT co_entidade, nu_ano_censo, field_name, v
  FROM reports UNPIVOT INCLUDE NULLS (v FOR field_name IN (COLUMNS('^in_')))
)
SELECT b.nu_ano_censo, b.field_name, a.v AS old_value, b.v AS new_value, count(*) AS n_schools
FROM flags a
JOIN flags b ON a.co_entidade = b.co_entidade AND a.field_name = b.field_name
            AND a.nu_ano_censo::BIGINT + 1 = b.nu_ano_censo
GROUP BY ALL
