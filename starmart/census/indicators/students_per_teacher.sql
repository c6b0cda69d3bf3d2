WITH stages AS (
  SELECT nu_ano_censo, co_uf, tp_dependencia,
         unnest(['bas', 'inf', 'fund', 'med']) AS stage,
         unnest([qt_mat_bas, qt_mat_inf, qt_mat_fund, qt_mat_med]) AS students,
         unnest([qt_doc_bas, qt_doc_inf, qt_doc_fund, qt_doc_med]) AS teachers
  FROM school_enrolment
)
SELECT nu_ano_censo, co_uf, tp_dependencia, stage,
       count(students) FILTER (teachers IS NOT NULL) AS n_schools,
       coalesce(sum(students) FILTER (teachers IS NOT NULL), 0)::BIGINT AS n_students,
       coalesce(sum(teachers) FILTER (students IS NOT NULL), 0)::BIGINT AS n_teachers,
       IF(n_teachers > 0, n_students / n_teachers, NULL) AS students_per_teacher
FROM stages GROUP BY 1, 2, 3, 4
