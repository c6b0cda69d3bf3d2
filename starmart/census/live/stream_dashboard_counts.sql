SELECT nu_ano_censo, co_regiao,
       CASE tp_dependencia WHEN 1 THEN 'Federal' WHEN 2 THEN 'State'
            WHEN 3 THEN 'Municipal' WHEN 4 THEN 'Private' END AS dependency,
       count(DISTINCT record_id) AS n_schools,
       count(DISTINCT record_id) FILTER (in_internet = 1) AS n_with_internet
FROM school_infra GROUP BY ALL
