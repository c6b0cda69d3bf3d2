WITH texts AS (
  SELECT path, census_year, regexp_split_to_array(array_to_string(
           [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], ''
         ) || chr(10), '\r?\n') AS raw
  FROM enrolment_files
  WHERE suffix(path, '.csv')
), files AS (
  SELECT path, census_year,
         [[IF(contains(field, ';'), field[2:-2], field)
           FOR field IN regexp_extract_all(line || ';', '("[^"]*;[^"]*"|[^;]*);', 1)]
          FOR line IN raw IF trim(line, ' ') <> ''] AS lines,
         coalesce(lines[1], []) AS header,
         [lower(name) FOR name IN header] AS names
  FROM texts
), cells AS (
  SELECT path, census_year, line_no, name,
         nullif(fields[list_position(names, name)], '') AS cell
  FROM (SELECT path, census_year, names, unnest(lines[2:]) AS fields,
               generate_subscripts(lines[2:], 1) AS line_no
        FROM files), unnest(list_distinct(names)) AS t(name)
), records AS (
  PIVOT cells ON name IN (
    'nu_ano_censo', 'co_entidade', 'no_entidade', 'no_uf', 'no_municipio', 'co_municipio',
    'in_banheiro', 'qt_mat_bas', 'qt_mat_bas_indigena', 'in_item_003', 'in_item_020'
  ) USING max(cell) GROUP BY path, census_year, line_no
)
SELECT * EXCLUDE (census_year, line_no) FROM records
