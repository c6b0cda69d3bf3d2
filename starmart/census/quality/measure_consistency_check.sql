WITH assessed AS (
  SELECT record_id, nu_ano_censo,
         tp_dependencia NOT BETWEEN 1 AND 4 OR tp_localizacao NOT BETWEEN 1 AND 2
           OR list_min(flags) < 0 OR list_max(flags) > 1 AS unknown_code,
         list_min(measures) < 0 AS negative_measure,
         nu_salas_utilizadas > nu_salas_existentes AS rooms_in_use,
         nu_comp_administrativo::BIGINT + nu_comp_aluno > nu_computador AS computer_total,
         in_computador = 0 AND nu_computador > 0 AS computer_flag
  FROM (SELECT *, [*COLUMNS('^in_')] AS flags, [*COLUMNS('^nu_(salas|comp|func)')] AS measures
        FROM school_infra)
)
SELECT DISTINCT record_id, rule_name, nu_ano_censo
FROM assessed UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (record_id, nu_ano_censo))))
WHERE broken
