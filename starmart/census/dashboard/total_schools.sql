SELECT count(*) AS n_schools FROM stored_fact
