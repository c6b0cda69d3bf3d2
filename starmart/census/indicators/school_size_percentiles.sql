WITH sizes AS (
  SELECT nu_ano_censo, tp_dependencia, tp_localizacao, count(*) AS n_schools,
         list(qt_mat_bas ORDER BY qt_mat_bas) AS ordered, avg(qt_mat_bas) AS mean_size
  FROM school_enrolment WHERE qt_mat_bas IS NOT NULL GROUP BY ALL
)
SELECT nu_ano_censo, tp_dependencia, tp_localizacao, n_schools,
       ordered[(10 * n_schools + 99) // 100] AS p10,
       ordered[(50 * n_schools + 99) // 100] AS p50,
       ordered[(90 * n_schools + 99) // 100] AS p90,
       ordered[(99 * n_schools + 99) // 100] AS p99,
       mean_size
FROM sizes
