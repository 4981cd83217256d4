-- Songs whose genre list holds a token that is not a 32-bit decimal integer.
WITH t AS (
  SELECT song_id, genre_ids, string_split(genre_ids, '|') AS toks FROM songs WHERE genre_ids IS NOT NULL),
c AS (
  SELECT song_id, genre_ids, len(toks)::INTEGER AS tokens,
         len(list_filter(toks, lambda x: NOT (regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[0-9]+')
              AND TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL)))::INTEGER AS bad_tokens
  FROM t)
SELECT * FROM c WHERE bad_tokens > 0
