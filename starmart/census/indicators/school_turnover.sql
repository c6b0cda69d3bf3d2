WITH seen AS (
  SELECT DISTINCT co_entidade, nu_ano_censo,
         dense_rank() OVER (ORDER BY nu_ano_censo) AS year_no,
         min(nu_ano_censo) OVER (PARTITION BY co_entidade) AS first_year
  FROM school_infra WHERE co_entidade IS NOT NULL AND nu_ano_censo IS NOT NULL
), years AS (
  SELECT s.nu_ano_censo, count(*) AS n_schools,
         count(*) FILTER (s.nu_ano_censo = s.first_year) AS n_new,
         count(p.co_entidade) AS n_continuing
  FROM seen s LEFT JOIN seen p ON p.co_entidade = s.co_entidade AND p.year_no + 1 = s.year_no
  GROUP BY ALL
)
SELECT *, n_schools - n_new - n_continuing AS n_returning,
       lag(n_schools, 1, 0) OVER (ORDER BY nu_ano_censo) - n_continuing AS n_gone
FROM years
