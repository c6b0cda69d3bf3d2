SELECT nu_ano_censo, co_municipio, count(*) AS n_schools,
       count(*) FILTER (lacking) AS n_schools_lacking,
       coalesce(sum(qt_mat_bas), 0)::BIGINT AS n_students,
       coalesce(sum(qt_mat_bas) FILTER (lacking), 0)::BIGINT AS n_students_lacking,
       IF(n_students > 0, n_students_lacking / n_students, NULL) AS share_lacking
FROM (SELECT *, 0 IN (in_agua_potavel, in_banheiro)
                OR 1 IN (in_energia_inexistente, in_esgoto_inexistente) AS lacking
      FROM school_enrolment)
GROUP BY 1, 2
