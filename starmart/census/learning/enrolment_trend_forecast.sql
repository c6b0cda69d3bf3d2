WITH reports AS (
  SELECT * FROM school_enrolment
  WHERE co_entidade IS NOT NULL AND nu_ano_censo IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY co_entidade, nu_ano_censo
                             ORDER BY reported_at DESC, record_id DESC) = 1
), yearly AS (
  SELECT co_municipio, nu_ano_censo, sum(qt_mat_bas) AS total,
         max(nu_ano_censo) OVER () + 1 AS forecast_year
  FROM reports WHERE co_municipio IS NOT NULL AND qt_mat_bas IS NOT NULL
  GROUP BY co_municipio, nu_ano_censo
)
SELECT co_municipio, count(*) AS n_years,
       round(regr_slope(total, nu_ano_censo - forecast_year), 4) + 0.0 AS slope, forecast_year,
       round(regr_intercept(total, nu_ano_censo - forecast_year), 4) + 0.0 AS forecast_students
FROM yearly GROUP BY co_municipio, forecast_year HAVING count(*) >= 2
