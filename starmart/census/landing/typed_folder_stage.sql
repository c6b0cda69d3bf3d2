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
), columns AS (
  SELECT column_name, [fields[list_position(names, column_name)] FOR fields IN lines[2:]] AS cells
  FROM files, unnest(list_distinct(names)) AS t(column_name)
  WHERE len(names) > 1 AND column_name <> ''
), cells AS (
  SELECT column_name, nullif(cell, '') AS written,
         nullif(regexp_replace(cell, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), '') AS value
  FROM (SELECT column_name, unnest(list_append(cells, NULL)) AS cell FROM columns)
), types AS (
  SELECT column_name, CASE
           WHEN count(value) = 0 THEN 'string'
           WHEN bool_and(value SIMILAR TO '[+-]?[0-9]+')
                AND count(try_cast(value AS BIGINT)) = count(value)
             THEN IF(count(try_cast(value AS INT)) = count(value), 'int', 'bigint')
           WHEN bool_and(value SIMILAR TO '[+-]?[0-9]*\.?[0-9]*'
                         AND len(regexp_replace(value, '[^0-9]', '', 'g')) BETWEEN 1 AND 15)
             THEN 'double'
           ELSE 'string' END AS stored_type
  FROM cells GROUP BY column_name
)
SELECT column_name, stored_type,
       (SELECT sum(len(lines) - 1) FROM files WHERE len(names) > 1)::BIGINT AS n_rows,
       IF(stored_type = 'string', count(written), count(value)) AS n_filled,
       CASE stored_type WHEN 'string' THEN count(DISTINCT written)
                        WHEN 'double' THEN count(DISTINCT try_cast(value AS DOUBLE))
                        ELSE count(DISTINCT try_cast(value AS BIGINT)) END AS n_distinct,
       IF(stored_type = 'string', NULL, fsum(try_cast(value AS DOUBLE))) AS total,
       IF(stored_type = 'string', coalesce(sum(len(written)), 0), NULL)::BIGINT AS n_chars
FROM cells JOIN types USING (column_name)
GROUP BY column_name, stored_type
