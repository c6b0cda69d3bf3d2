SELECT f.id AS old_id, false AS is_new, nu_ano_censo, nu_salas_existentes, nu_salas_utilizadas,
       nu_computador, nu_comp_administrativo, nu_comp_aluno, nu_funcionarios, l.co_uf,
       l.co_municipio, l.co_regiao,
       c1.code AS tp_dependencia,
       c2.code AS tp_localizacao,
       c3.code AS in_energia_inexistente,
       c4.code AS in_esgoto_inexistente,
       c5.code AS in_biblioteca,
       c6.code AS in_refeitorio,
       c7.code AS in_computador,
       c8.code AS in_internet
FROM stored_fact f
LEFT JOIN stored_dim_local l ON l.id = f.id_dim_local
LEFT JOIN stored_dim_codes c1
  ON c1.field_name = 'tp_dependencia' AND c1.id = f.id_dim_tp_dependencia
LEFT JOIN stored_dim_codes c2
  ON c2.field_name = 'tp_localizacao' AND c2.id = f.id_dim_tp_localizacao
LEFT JOIN stored_dim_codes c3
  ON c3.field_name = 'in_energia_inexistente' AND c3.id = f.id_dim_in_energia_inexistente
LEFT JOIN stored_dim_codes c4
  ON c4.field_name = 'in_esgoto_inexistente' AND c4.id = f.id_dim_in_esgoto_inexistente
LEFT JOIN stored_dim_codes c5
  ON c5.field_name = 'in_biblioteca' AND c5.id = f.id_dim_in_biblioteca
LEFT JOIN stored_dim_codes c6
  ON c6.field_name = 'in_refeitorio' AND c6.id = f.id_dim_in_refeitorio
LEFT JOIN stored_dim_codes c7
  ON c7.field_name = 'in_computador' AND c7.id = f.id_dim_in_computador
LEFT JOIN stored_dim_codes c8
  ON c8.field_name = 'in_internet' AND c8.id = f.id_dim_in_internet
UNION ALL
SELECT NULL, true, nu_ano_censo, nu_salas_existentes, nu_salas_utilizadas, nu_computador,
       nu_comp_administrativo, nu_comp_aluno, nu_funcionarios,
       IF(located, co_uf, NULL) AS co_uf,
       IF(located, co_municipio, NULL) AS co_municipio,
       IF(located, co_regiao, NULL) AS co_regiao,
       tp_dependencia, tp_localizacao, in_energia_inexistente, in_esgoto_inexistente,
       in_biblioteca, in_refeitorio, in_computador, in_internet
FROM (SELECT *, co_uf IS NOT NULL AND co_municipio IS NOT NULL AND co_regiao IS NOT NULL AS located
      FROM school_infra)
