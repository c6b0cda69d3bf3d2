SELECT record_id,
       CASE tp_dependencia WHEN 1 THEN 'Federal' WHEN 2 THEN 'State'
            WHEN 3 THEN 'Municipal' WHEN 4 THEN 'Private' END AS dependency,
       CASE tp_localizacao WHEN 1 THEN 'Urban' WHEN 2 THEN 'Rural' END AS location_type,
       CASE in_energia_inexistente WHEN 0 THEN true WHEN 1 THEN false END AS has_electricity,
       CASE in_esgoto_inexistente WHEN 0 THEN true WHEN 1 THEN false END AS has_sewage,
       CASE in_biblioteca WHEN 1 THEN true WHEN 0 THEN false END AS has_library,
       CASE in_refeitorio WHEN 1 THEN true WHEN 0 THEN false END AS has_cafeteria,
       CASE in_computador WHEN 1 THEN true WHEN 0 THEN false END AS has_computers,
       CASE in_internet WHEN 1 THEN true WHEN 0 THEN false END AS has_internet
FROM school_infra
