WITH schools AS (
  SELECT nu_ano_censo, l.co_regiao, d.code AS tp_dependencia, s.code AS tp_localizacao,
         i.code AS in_internet, nu_computador
  FROM stored_fact f
  LEFT JOIN stored_dim_local l ON l.id = f.id_dim_local
  LEFT JOIN stored_dim_codes d
    ON d.field_name = 'tp_dependencia' AND d.id = f.id_dim_tp_dependencia
  LEFT JOIN stored_dim_codes s
    ON s.field_name = 'tp_localizacao' AND s.id = f.id_dim_tp_localizacao
  LEFT JOIN stored_dim_codes i
    ON i.field_name = 'in_internet' AND i.id = f.id_dim_in_internet
)
SELECT concat_ws(',',
         IF(grouping(nu_ano_censo) = 0, 'nu_ano_censo', NULL),
         IF(grouping(co_regiao) = 0, 'co_regiao', NULL),
         IF(grouping(tp_dependencia) = 0, 'tp_dependencia', NULL),
         IF(grouping(tp_localizacao) = 0, 'tp_localizacao', NULL),
         IF(grouping(in_internet) = 0, 'in_internet', NULL)) AS grouped_by,
       nu_ano_censo, co_regiao, tp_dependencia, tp_localizacao, in_internet,
       count(*) AS n_schools, sum(nu_computador)::BIGINT AS n_computers
FROM schools
GROUP BY CUBE (nu_ano_censo, co_regiao, tp_dependencia, tp_localizacao, in_internet)
HAVING count(*) > 0
