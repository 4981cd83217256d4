-- Each user's most played main genre (smallest on ties) and its share of the user's plays.
WITH s AS (
  SELECT song_id,
         CASE WHEN regexp_full_match(trim(split_part(genre_ids, '|', 1), E' \t\n\r'), '[0-9]+')
              THEN TRY_CAST(trim(split_part(genre_ids, '|', 1), E' \t\n\r') AS INTEGER) END AS genre_id_1
  FROM songs),
j AS (SELECT p.msno, s.genre_id_1 FROM plays p LEFT JOIN s ON p.song_id = s.song_id),
per_pair AS (SELECT msno, genre_id_1, count(*) AS n FROM j GROUP BY msno, genre_id_1),
totals AS (SELECT msno, sum(n) AS total, count(genre_id_1) AS genres FROM per_pair GROUP BY msno),
best AS (
  SELECT msno, genre_id_1, n,
         row_number() OVER (PARTITION BY msno ORDER BY n DESC, genre_id_1 ASC) AS rn
  FROM per_pair WHERE genre_id_1 IS NOT NULL)
SELECT b.msno, b.genre_id_1::INTEGER AS top_genre, b.n::BIGINT AS genre_plays,
       b.n::DOUBLE / t.total AS share, t.genres::BIGINT AS genres
FROM best b JOIN totals t ON b.msno = t.msno
WHERE b.rn = 1
