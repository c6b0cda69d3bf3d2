WITH cells AS MATERIALIZED (
  SELECT * FROM (SELECT row_number() OVER () AS row_no, COLUMNS('^(co|no|sg|tp)_')::VARCHAR
                 FROM school_enrolment)
    UNPIVOT INCLUDE NULLS (v FOR field IN (COLUMNS(* EXCLUDE (row_no))))
), joint AS (
  SELECT a.field AS determinant, b.field AS dependent, a.v, count(a.v || b.v) AS n
  FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.field <> b.field
  GROUP BY a.field, b.field, a.v, b.v
), per_value AS (
  SELECT determinant, dependent, sum(n) AS n_all, max(n) AS n_top, count(*) FILTER (n > 0) AS kinds
  FROM joint GROUP BY determinant, dependent, v
)
SELECT determinant, dependent, sum(n_all)::BIGINT AS n_rows,
       count(*) FILTER (kinds > 0) AS n_values, count(*) FILTER (kinds > 1) AS n_conflicting,
       sum(n_all - n_top)::BIGINT AS n_rows_off
FROM per_value GROUP BY ALL
