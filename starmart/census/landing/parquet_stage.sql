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
), per_file AS (
  SELECT column_name,
         len([1 FOR fields IN lines[2:] IF fields[list_position(names, column_name)] <> '']) AS n
  FROM files, unnest(list_distinct(names)) AS t(column_name)
  WHERE len(names) > 1 AND column_name <> ''
)
SELECT column_name, (SELECT sum(len(lines) - 1) FROM files WHERE len(names) > 1)::BIGINT AS n_rows,
       sum(n)::BIGINT AS n_filled
FROM per_file GROUP BY column_name
