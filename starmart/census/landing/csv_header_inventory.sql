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
)
SELECT path, generate_subscripts(header, 1)::INT AS position,
       nullif(unnest(header), '') AS column_name, len(header)::INT AS n_columns
FROM files
