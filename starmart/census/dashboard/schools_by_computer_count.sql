SELECT nu_computador, count(*) AS n_schools FROM stored_fact GROUP BY ALL
