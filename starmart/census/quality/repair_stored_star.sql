WITH versions AS (
  SELECT *, [(v IS NOT NULL, v) FOR v IN content] AS sort_key
  FROM (SELECT *, [*COLUMNS('^(nu|id)_')] AS content
        FROM (SELECT DISTINCT * FROM stored_fact WHERE id IS NOT NULL
              UNION ALL SELECT * FROM stored_fact WHERE id IS NULL))
), assessed AS (
  SELECT *, id IS NOT NULL
            AND row_number() OVER (PARTITION BY id ORDER BY sort_key DESC) = 1 AS keeps_id
  FROM versions
)
SELECT IF(keeps_id, f.id, (SELECT greatest(max(id), 0) FROM stored_fact)
                          + row_number() OVER (PARTITION BY keeps_id ORDER BY sort_key)) AS id,
       nu_ano_censo, nu_salas_existentes, nu_salas_utilizadas, nu_computador,
       nu_comp_administrativo, nu_comp_aluno, nu_funcionarios,
       l.id AS id_dim_local,
       c1.id AS id_dim_tp_dependencia,
       c2.id AS id_dim_tp_localizacao,
       c3.id AS id_dim_in_energia_inexistente,
       c4.id AS id_dim_in_esgoto_inexistente,
       c5.id AS id_dim_in_biblioteca,
       c6.id AS id_dim_in_refeitorio,
       c7.id AS id_dim_in_computador,
       c8.id AS id_dim_in_internet
FROM assessed f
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
