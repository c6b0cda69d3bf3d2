WITH answers AS (
  SELECT nu_ano_censo, co_uf, tp_localizacao, in_biblioteca AS library,
         in_refeitorio AS cafeteria, in_computador AS computers, in_internet AS internet,
         1 - in_energia_inexistente::BIGINT AS electricity,
         1 - in_esgoto_inexistente::BIGINT AS sewage
  FROM school_infra
  WHERE nu_ano_censo IS NOT NULL AND co_uf IS NOT NULL AND tp_localizacao IS NOT NULL
), shares AS (
  SELECT nu_ano_censo, co_uf, tp_localizacao, facility,
         count(*) FILTER (has IN (0, 1)) AS n_reported, count(*) FILTER (has = 1) AS n_present,
         n_present / nullif(n_reported, 0) AS coverage
  FROM answers UNPIVOT INCLUDE NULLS (
    has FOR facility IN (library, cafeteria, computers, internet, electricity, sewage))
  GROUP BY 1, 2, 3, 4
)
SELECT s.*, p.coverage AS previous_coverage
FROM shares s
LEFT JOIN shares p ON p.nu_ano_censo::BIGINT + 1 = s.nu_ano_censo AND p.co_uf = s.co_uf
                  AND p.tp_localizacao = s.tp_localizacao AND p.facility = s.facility
