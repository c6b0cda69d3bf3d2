WITH typed AS (
  SELECT line_id,
         try_cast(regexp_extract(co_entidade,
                                 '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)
           AS co_entidade,
         try_cast(regexp_extract(COLUMNS(* EXCLUDE (line_id, co_entidade)),
                                 '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT)
  FROM infra_text
), filled AS (
  SELECT line_id, count(*) FILTER (regexp_matches(text, '[^[:space:]]')) AS n
  FROM infra_text UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (line_id))))
  GROUP BY line_id
), converted AS (
  SELECT line_id, list_count([*COLUMNS(* EXCLUDE (line_id))]) AS n FROM typed
)
SELECT line_id, co_entidade, nu_ano_censo, nu_salas_existentes, nu_salas_utilizadas,
       nu_computador, nu_comp_administrativo, nu_comp_aluno, nu_funcionarios, co_uf,
       co_municipio, co_regiao, tp_dependencia, tp_localizacao, in_energia_inexistente,
       in_esgoto_inexistente, in_biblioteca, in_refeitorio, in_computador, in_internet,
       (filled.n - converted.n)::INT AS n_failed
FROM typed JOIN filled USING (line_id) JOIN converted USING (line_id)
