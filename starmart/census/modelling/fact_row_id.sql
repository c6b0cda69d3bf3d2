SELECT row_number() OVER (ORDER BY reported_at, record_id) AS id,
       record_id, nu_ano_censo, co_entidade
FROM school_infra
