WITH texts AS (
  -- DuckDB has no CRC-32, so it is taken bit by bit over the digits of the id.
  SELECT doc_id,
         xor(list_reduce(
           [4294967295] || flatten([[(ascii(digit) >> bit) & 1 FOR bit IN range(8)]
                                    FOR digit IN string_split(doc_id::VARCHAR, '')]),
           lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384)
         ), 4294967295) % 10 = 0 AS held_out,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                   'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
), tokens AS (
  -- No word holds a space, so one can stand for the end of a text.
  SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [' ']) AS token
  FROM texts
), counts AS (
  SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
  SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       fsum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
