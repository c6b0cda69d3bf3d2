SELECT record_id, nu_ano_censo, nu_salas_existentes, nu_salas_utilizadas, nu_computador,
       nu_comp_administrativo, nu_comp_aluno, nu_funcionarios,
       IF(located, co_uf, NULL) AS co_uf,
       IF(located, co_municipio, NULL) AS co_municipio,
       IF(located, co_regiao, NULL) AS co_regiao,
       tp_dependencia, tp_localizacao, in_energia_inexistente, in_esgoto_inexistente,
       in_biblioteca, in_refeitorio, in_computador, in_internet
FROM (SELECT *, co_uf IS NOT NULL AND co_municipio IS NOT NULL AND co_regiao IS NOT NULL AS located
      FROM school_infra)
