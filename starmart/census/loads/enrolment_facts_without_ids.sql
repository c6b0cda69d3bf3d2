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
        FROM files
        WHERE list_has_all(names, [
          'qt_doc_bas', 'qt_doc_inf', 'qt_doc_fund', 'qt_doc_med', 'qt_mat_bas', 'qt_mat_inf',
          'qt_mat_fund', 'qt_mat_med', 'qt_mat_bas_nd', 'qt_mat_bas_branca', 'qt_mat_bas_preta',
          'qt_mat_bas_parda', 'qt_mat_bas_amarela', 'qt_mat_bas_indigena', 'nu_ano_censo',
          'no_uf', 'sg_uf', 'co_uf', 'no_municipio', 'co_municipio', 'tp_dependencia',
          'tp_localizacao', 'in_agua_potavel', 'in_energia_inexistente',
          'in_esgoto_inexistente', 'in_banheiro', 'in_biblioteca', 'in_refeitorio',
          'in_computador', 'in_internet', 'in_equip_nenhum'])),
       unnest(list_distinct(names)) AS t(name)
), records AS (
  PIVOT cells ON name IN (
    'qt_doc_bas', 'qt_doc_inf', 'qt_doc_fund', 'qt_doc_med', 'qt_mat_bas', 'qt_mat_inf',
    'qt_mat_fund', 'qt_mat_med', 'qt_mat_bas_nd', 'qt_mat_bas_branca', 'qt_mat_bas_preta',
    'qt_mat_bas_parda', 'qt_mat_bas_amarela', 'qt_mat_bas_indigena', 'nu_ano_censo', 'no_uf',
    'sg_uf', 'co_uf', 'no_municipio', 'co_municipio', 'tp_dependencia', 'tp_localizacao',
    'in_agua_potavel', 'in_energia_inexistente', 'in_esgoto_inexistente', 'in_banheiro',
    'in_biblioteca', 'in_refeitorio', 'in_computador', 'in_internet', 'in_equip_nenhum'
  ) USING max(cell) GROUP BY path, census_year, line_no
)
SELECT try_cast(regexp_extract(COLUMNS('^(qt|nu)_'),
                               '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT),
       IF(located, no_uf, NULL) AS no_uf,
       IF(located, sg_uf, NULL) AS sg_uf,
       IF(located, co_uf, NULL) AS co_uf,
       IF(located, no_municipio, NULL) AS no_municipio,
       IF(located, co_municipio, NULL) AS co_municipio,
       try_cast(regexp_extract(COLUMNS('^(tp|in)_'),
                               '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT)
FROM (SELECT *, no_uf || sg_uf || co_uf || no_municipio || co_municipio IS NOT NULL AS located
      FROM records)
