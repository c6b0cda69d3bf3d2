WITH reports AS (
  SELECT nu_ano_censo, co_uf, co_municipio, tp_dependencia, true AS is_infra,
         nu_salas_existentes AS rooms, NULL AS students
  FROM school_infra
  UNION ALL
  SELECT nu_ano_censo, co_uf, co_municipio, tp_dependencia, false, NULL, qt_mat_bas
  FROM school_enrolment
)
SELECT nu_ano_censo, IF(r.co_municipio IS NULL, NULL, r.co_uf) AS co_uf,
       IF(r.co_uf IS NULL, NULL, r.co_municipio) AS co_municipio, tp_dependencia,
       count(*) FILTER (is_infra) AS n_infra, count(*) FILTER (NOT is_infra) AS n_enrolment,
       sum(rooms)::BIGINT AS n_rooms, sum(students)::BIGINT AS n_students
FROM reports r
GROUP BY 1, 2, 3, 4
