WITH schools AS (
  SELECT * FROM school_infra
  WHERE co_entidade IS NOT NULL AND nu_ano_censo IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY co_entidade, nu_ano_censo
                             ORDER BY reported_at DESC, record_id DESC) = 1
), students AS (
  SELECT * FROM school_enrolment
  WHERE co_entidade IS NOT NULL AND nu_ano_censo IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY co_entidade, nu_ano_censo
                             ORDER BY reported_at DESC, record_id DESC) = 1
)
SELECT nu_ano_censo, co_regiao, schools.tp_dependencia, count(*) AS n_schools,
       sum(qt_mat_bas)::BIGINT AS n_students, sum(nu_comp_aluno)::BIGINT AS n_computers,
       sum(nu_salas_utilizadas)::BIGINT AS n_rooms,
       IF(n_computers > 0, n_students / n_computers, NULL) AS students_per_computer,
       IF(n_rooms > 0, n_students / n_rooms, NULL) AS students_per_room
FROM schools JOIN students USING (co_entidade, nu_ano_censo)
WHERE qt_mat_bas IS NOT NULL AND nu_comp_aluno IS NOT NULL AND nu_salas_utilizadas IS NOT NULL
GROUP BY 1, 2, 3
