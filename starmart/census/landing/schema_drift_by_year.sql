WITH texts AS (
  SELECT path, census_year, regexp_split_to_array(array_to_string(
           [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], ''
         ) || chr(10), '\r?\n') AS raw
  FROM infra_files
), files AS (
  SELECT path, census_year,
         [[IF(contains(field, '|'), field[2:-2], field)
           FOR field IN regexp_extract_all(line || '|', '("[^"]*\|[^"]*"|[^|]*)\|', 1)]
          FOR line IN raw IF trim(line, ' ') <> ''] AS lines,
         coalesce(lines[1], []) AS header,
         [lower(name) FOR name IN header] AS names
  FROM texts
), years AS (
  SELECT census_year, count(*) AS n_year_files,
         lag(census_year) OVER (ORDER BY census_year) AS previous_year
  FROM files WHERE len(names) > 1 GROUP BY census_year
), found AS (
  SELECT census_year, column_name, count(*) AS n_files
  FROM (SELECT census_year, unnest(list_distinct(names)) AS column_name
        FROM files WHERE len(names) > 1)
  WHERE column_name <> '' GROUP BY ALL
), wanted AS (
  SELECT DISTINCT y.*, f.column_name
  FROM years y JOIN found f ON f.census_year IN (y.census_year, y.previous_year)
)
SELECT w.census_year, w.column_name,
       CASE WHEN w.previous_year IS NULL THEN 'initial' WHEN this.n_files IS NULL THEN 'dropped'
            WHEN prior.n_files IS NULL THEN 'added' ELSE 'kept' END AS drift,
       coalesce(this.n_files, 0) AS n_files, w.n_year_files
FROM wanted w
LEFT JOIN found this ON this.census_year = w.census_year AND this.column_name = w.column_name
LEFT JOIN found prior ON prior.census_year = w.previous_year AND prior.column_name = w.column_name
