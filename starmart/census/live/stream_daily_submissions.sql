SELECT report_day, co_regiao, count(*) AS n_rows,
       count(*) FILTER (nu_ano_censo < year(report_day)) AS n_overdue
FROM (SELECT *, make_timestamp(epoch_us(reported_at))::DATE AS report_day FROM school_infra)
GROUP BY ALL
