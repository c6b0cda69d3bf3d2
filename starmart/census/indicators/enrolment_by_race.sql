WITH sums AS (
  SELECT nu_ano_censo, co_uf, tp_dependencia, replace(field, 'qt_mat_bas_', '') AS race,
         coalesce(sum(n), 0)::BIGINT AS n_students
  FROM school_enrolment UNPIVOT INCLUDE NULLS (n FOR field IN (COLUMNS('^qt_mat_bas_')))
  GROUP BY ALL
)
SELECT *, IF(sum(n_students) OVER everyone > 0,
             n_students / sum(n_students) OVER everyone, NULL) AS share
FROM sums
WINDOW everyone AS (PARTITION BY nu_ano_censo, co_uf, tp_dependencia)
