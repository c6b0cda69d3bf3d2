SELECT nu_ano_censo, co_uf,
       (row_number() OVER (PARTITION BY nu_ano_censo, co_uf
                           ORDER BY sum(qt_mat_bas) DESC, co_municipio))::INT AS position,
       co_municipio, sum(qt_mat_bas)::BIGINT AS n_students, count(*) AS n_schools
FROM school_enrolment
WHERE nu_ano_censo IS NOT NULL AND co_uf IS NOT NULL AND co_municipio IS NOT NULL
  AND qt_mat_bas IS NOT NULL
GROUP BY nu_ano_censo, co_uf, co_municipio
QUALIFY "position" <= 10
