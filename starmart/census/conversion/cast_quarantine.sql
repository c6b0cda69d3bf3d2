SELECT line_id, field_name, raw_value,
       IF(regexp_full_match(raw_value, '[[:space:]]*[+-]?[0-9]+[[:space:]]*'),
          'out_of_range', 'malformed') AS reason
FROM infra_text UNPIVOT (raw_value FOR field_name IN (COLUMNS(* EXCLUDE (line_id, co_entidade))))
WHERE regexp_matches(raw_value, '[^[:space:]]')
  AND try_cast(regexp_extract(raw_value, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT)
      IS NULL
