-- Per artist: songs, and the commonest main genre and language with their shares of the songs that have one.
WITH s AS (
  SELECT artist_name, nullif(language, -1) AS l,
         CASE WHEN regexp_full_match(regexp_replace(split_part(genre_ids, '|', 1), '^\s+|\s+$', '', 'g'), '[0-9]+')
              THEN TRY_CAST(regexp_replace(split_part(genre_ids, '|', 1), '^\s+|\s+$', '', 'g') AS INTEGER) END AS g
  FROM songs WHERE artist_name IS NOT NULL),
a AS (SELECT artist_name, count(*) AS songs, count(g) AS genre_songs, count(l) AS language_songs FROM s GROUP BY 1),
g AS (SELECT artist_name, g, count(*) AS n, row_number() OVER (PARTITION BY artist_name ORDER BY count(*) DESC, g) AS r
      FROM s WHERE g IS NOT NULL GROUP BY 1, 2),
l AS (SELECT artist_name, l, count(*) AS n, row_number() OVER (PARTITION BY artist_name ORDER BY count(*) DESC, l) AS r
      FROM s WHERE l IS NOT NULL GROUP BY 1, 2)
SELECT a.artist_name, a.songs, a.genre_songs, g.g AS main_genre, g.n::DOUBLE / a.genre_songs AS genre_share,
       a.language_songs, l.l AS main_language, l.n::DOUBLE / a.language_songs AS language_share
FROM a LEFT JOIN g ON g.artist_name = a.artist_name AND g.r = 1
       LEFT JOIN l ON l.artist_name = a.artist_name AND l.r = 1
