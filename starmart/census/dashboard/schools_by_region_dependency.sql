SELECT l.co_regiao,
       CASE d.code WHEN 1 THEN 'Federal' WHEN 2 THEN 'State'
            WHEN 3 THEN 'Municipal' WHEN 4 THEN 'Private' END AS dependency,
       count(*) AS n_schools
FROM stored_fact f
LEFT JOIN stored_dim_local l ON l.id = f.id_dim_local
LEFT JOIN stored_dim_codes d
  ON d.field_name = 'tp_dependencia' AND d.id = f.id_dim_tp_dependencia
GROUP BY ALL
