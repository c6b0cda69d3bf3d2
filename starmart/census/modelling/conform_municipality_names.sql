WITH named AS (
  SELECT co_municipio, nu_ano_censo, no_municipio AS raw,
         trim(nfc_normalize(no_municipio), ' ') AS cleaned
  FROM school_enrolment
  WHERE co_municipio IS NOT NULL AND no_municipio IS NOT NULL AND nu_ano_censo IS NOT NULL
), chosen AS (
  SELECT co_municipio, cleaned AS no_municipio, nu_ano_censo AS last_year
  FROM named GROUP BY co_municipio, cleaned, nu_ano_censo
  QUALIFY row_number() OVER (PARTITION BY co_municipio
                             ORDER BY nu_ano_censo DESC, count(*) DESC, cleaned) = 1
)
SELECT * FROM chosen
JOIN (SELECT co_municipio, count(DISTINCT raw) AS n_raw_names,
             count(DISTINCT cleaned) AS n_cleaned_names
      FROM named GROUP BY co_municipio) USING (co_municipio)
