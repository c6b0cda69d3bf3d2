SELECT record_id,
       (SELECT min(id) FROM stored_dim_local l
        WHERE l.co_uf IS NOT DISTINCT FROM s.co_uf
          AND l.co_municipio IS NOT DISTINCT FROM s.co_municipio
          AND l.co_regiao IS NOT DISTINCT FROM s.co_regiao) AS id_dim_local,
       (SELECT min(id) FROM stored_dim_codes
        WHERE field_name = 'tp_dependencia' AND code IS NOT DISTINCT FROM tp_dependencia)
         AS id_dim_tp_dependencia,
       (SELECT min(id) FROM stored_dim_codes
        WHERE field_name = 'in_internet' AND code IS NOT DISTINCT FROM in_internet)
         AS id_dim_in_internet
FROM school_infra s
