SELECT max(nu_ano_censo) AS latest_year FROM stored_fact
