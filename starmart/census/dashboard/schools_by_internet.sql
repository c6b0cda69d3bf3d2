SELECT i.code AS in_internet, count(*) AS n_schools
FROM stored_fact f
LEFT JOIN stored_dim_codes i
  ON i.field_name = 'in_internet' AND i.id = f.id_dim_in_internet
GROUP BY ALL
