-- Play-weighted modes of language and main genre, and the play-weighted mean log length.
WITH j AS (
  SELECT nullif(s.language, -1) AS language,
         CASE WHEN regexp_full_match(regexp_replace(split_part(s.genre_ids, '|', 1), '^\s+|\s+$', '', 'g'), '[0-9]+')
              THEN TRY_CAST(regexp_replace(split_part(s.genre_ids, '|', 1), '^\s+|\s+$', '', 'g') AS INTEGER) END AS genre_id_1,
         CASE WHEN s.song_length > 0 THEN ln(s.song_length) END AS log_length
  FROM plays p JOIN songs s ON p.song_id = s.song_id)
SELECT 'language' AS column_name, 'mode' AS statistic,
       (SELECT language FROM j WHERE language IS NOT NULL GROUP BY language ORDER BY count(*) DESC, language LIMIT 1)::DOUBLE AS value
UNION ALL
SELECT 'genre_id_1', 'mode',
       (SELECT genre_id_1 FROM j WHERE genre_id_1 IS NOT NULL GROUP BY genre_id_1 ORDER BY count(*) DESC, genre_id_1 LIMIT 1)::DOUBLE
UNION ALL
SELECT 'song_length_log', 'mean', (SELECT avg(log_length) FROM j)
