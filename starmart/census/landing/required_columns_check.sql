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
), compared AS (
  SELECT *, [
    'qt_doc_bas', 'qt_doc_inf', 'qt_doc_fund', 'qt_doc_med', 'qt_mat_bas', 'qt_mat_inf',
    'qt_mat_fund', 'qt_mat_med', 'qt_mat_bas_nd', 'qt_mat_bas_branca', 'qt_mat_bas_preta',
    'qt_mat_bas_parda', 'qt_mat_bas_amarela', 'qt_mat_bas_indigena', 'nu_ano_censo', 'no_uf',
    'sg_uf', 'co_uf', 'no_municipio', 'co_municipio', 'tp_dependencia', 'tp_localizacao',
    'in_agua_potavel', 'in_energia_inexistente', 'in_esgoto_inexistente', 'in_banheiro',
    'in_biblioteca', 'in_refeitorio', 'in_computador', 'in_internet', 'in_equip_nenhum'
  ] AS wanted, [name FOR name IN wanted IF NOT list_contains(names, name)] AS lacking
  FROM files
)
SELECT path, census_year, len(lacking) = 0 AS accepted, len(lacking)::INT AS n_missing,
       coalesce(array_to_string(list_sort(lacking), ','), '') AS missing,
       len([1 FOR name IN names IF NOT list_contains(wanted, name)])::INT AS n_unused
FROM compared
