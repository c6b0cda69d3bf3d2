SELECT nu_ano_censo, column_name, count(*) AS n_rows, count(*) - count(v) AS n_null,
       count(DISTINCT v) AS n_distinct, min(v) AS min_value, max(v) AS max_value,
       sum(v)::BIGINT AS total
FROM school_enrolment UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS('^(tp|in|qt)_')))
GROUP BY ALL
