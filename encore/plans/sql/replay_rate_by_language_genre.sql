-- Plays, listeners and replay rate by song language (-1 as null) and main genre.
WITH s AS (
  SELECT song_id, nullif(language, -1) AS language,
         CASE WHEN regexp_full_match(trim(split_part(genre_ids, '|', 1), E' \t\n\r'), '[0-9]+')
              THEN TRY_CAST(trim(split_part(genre_ids, '|', 1), E' \t\n\r') AS INTEGER) END AS genre_id_1
  FROM songs)
SELECT s.language, s.genre_id_1, count(*)::BIGINT AS plays, count(DISTINCT p.msno)::BIGINT AS listeners,
       avg(CASE WHEN p.target = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS replay_rate
FROM plays p LEFT JOIN s ON p.song_id = s.song_id
GROUP BY 1, 2
