WITH assessed AS (
  SELECT record_id, nu_ano_censo,
         tp_dependencia NOT BETWEEN 1 AND 4 OR tp_localizacao NOT BETWEEN 1 AND 2
           OR list_min(flags) < 0 OR list_max(flags) > 1 AS unknown_code,
         list_min(measures) < 0 AS negative_measure,
         qt_mat_inf::BIGINT + qt_mat_fund + qt_mat_med > qt_mat_bas AS stage_total,
         list_count(races) = 6 AND list_sum(races) <> qt_mat_bas AS race_total,
         qt_doc_inf > qt_doc_bas OR qt_doc_fund > qt_doc_bas OR qt_doc_med > qt_doc_bas
           AS teacher_total,
         qt_mat_bas > 0 AND qt_doc_bas = 0 AS no_teachers
  FROM (SELECT *, [*COLUMNS('^in_')] AS flags, [*COLUMNS('^qt_')] AS measures,
               [*COLUMNS('^qt_mat_bas_')] AS races
        FROM school_enrolment)
)
SELECT DISTINCT record_id, rule_name, nu_ano_censo
FROM assessed UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (record_id, nu_ano_censo))))
WHERE broken
