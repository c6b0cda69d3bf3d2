WITH reports AS (
  SELECT * FROM school_enrolment
  WHERE co_entidade IS NOT NULL AND nu_ano_censo IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY co_entidade, nu_ano_censo
                             ORDER BY reported_at DESC, record_id DESC) = 1
)
SELECT nu_ano_censo, co_uf, count(*) AS n_schools,
       coalesce(sum(qt_mat_bas), 0)::BIGINT AS n_students,
       coalesce(sum(qt_doc_bas), 0)::BIGINT AS n_teachers
FROM reports GROUP BY ALL
