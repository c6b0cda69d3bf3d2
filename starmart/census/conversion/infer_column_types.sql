WITH trimmed AS (
  SELECT column_name, regexp_replace(text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS v
  FROM infra_text UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (line_id))))
), classed AS (
  SELECT column_name, CASE
    WHEN coalesce(v, '') = '' THEN 'empty'
    WHEN regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS INT) IS NOT NULL THEN 'int'
    WHEN regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL THEN 'bigint'
    WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'double'
    ELSE 'other' END AS class
  FROM trimmed
), counted AS (
  SELECT column_name,
         count(*) FILTER (class = 'empty') AS n_empty,
         count(*) FILTER (class = 'int') AS n_int,
         count(*) FILTER (class = 'bigint') AS n_bigint,
         count(*) FILTER (class = 'double') AS n_double,
         count(*) FILTER (class = 'other') AS n_other
  FROM classed GROUP BY column_name
)
SELECT column_name,
       CASE WHEN n_other > 0 OR n_int + n_bigint + n_double = 0 THEN 'string'
            WHEN n_double > 0 THEN 'double' WHEN n_bigint > 0 THEN 'bigint'
            ELSE 'int' END AS inferred_type,
       * EXCLUDE (column_name)
FROM counted
