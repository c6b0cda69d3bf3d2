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
), cells AS (
  SELECT path, census_year, line_no, name,
         nullif(fields[list_position(names, name)], '') AS cell
  FROM (SELECT path, census_year, names, unnest(lines[2:]) AS fields,
               generate_subscripts(lines[2:], 1) AS line_no
        FROM files
        WHERE list_has_any(names, [
          'nu_ano_censo', 'nu_salas_existentes', 'nu_salas_utilizadas', 'nu_computador',
          'nu_comp_administrativo', 'nu_comp_aluno', 'nu_funcionarios', 'co_uf', 'co_municipio',
          'co_regiao', 'tp_dependencia', 'tp_localizacao', 'in_energia_inexistente',
          'in_esgoto_inexistente', 'in_biblioteca', 'in_refeitorio', 'in_computador',
          'in_internet'])), unnest(list_distinct(names)) AS t(name)
), records AS (
  PIVOT cells ON name IN (
    'nu_ano_censo', 'nu_salas_existentes', 'nu_salas_utilizadas', 'nu_computador',
    'nu_comp_administrativo', 'nu_comp_aluno', 'nu_funcionarios', 'co_uf', 'co_municipio',
    'co_regiao', 'tp_dependencia', 'tp_localizacao', 'in_energia_inexistente',
    'in_esgoto_inexistente', 'in_biblioteca', 'in_refeitorio', 'in_computador', 'in_internet'
  ) USING max(cell) GROUP BY path, census_year, line_no
), typed AS (
  SELECT try_cast(regexp_extract(COLUMNS(* EXCLUDE (path, census_year, line_no)),
                                 '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT)
  FROM records
)
SELECT nu_ano_censo, nu_salas_existentes, nu_salas_utilizadas, nu_computador,
       nu_comp_administrativo, nu_comp_aluno, nu_funcionarios,
       IF(located, co_uf, NULL) AS co_uf,
       IF(located, co_municipio, NULL) AS co_municipio,
       IF(located, co_regiao, NULL) AS co_regiao,
       tp_dependencia, tp_localizacao, in_energia_inexistente, in_esgoto_inexistente,
       in_biblioteca, in_refeitorio, in_computador, in_internet
FROM (SELECT *, co_uf IS NOT NULL AND co_municipio IS NOT NULL AND co_regiao IS NOT NULL AS located
      FROM typed)
