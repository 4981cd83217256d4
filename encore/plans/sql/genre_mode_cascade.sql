-- Main genre filled from the same artist, then lyricist, then composer; earlier fills vote later.
WITH s AS (
  SELECT song_id, artist_name, lyricist, composer,
         CASE WHEN regexp_full_match(regexp_replace(split_part(genre_ids, '|', 1), '^\s+|\s+$', '', 'g'), '[0-9]+')
              THEN TRY_CAST(regexp_replace(split_part(genre_ids, '|', 1), '^\s+|\s+$', '', 'g') AS INTEGER) END AS g0
  FROM songs),
m1 AS (SELECT artist_name AS k, g0 AS m FROM (SELECT artist_name, g0, row_number() OVER (PARTITION BY artist_name ORDER BY count(*) DESC, g0) rn
       FROM s WHERE artist_name IS NOT NULL AND g0 IS NOT NULL GROUP BY artist_name, g0) WHERE rn = 1),
s1 AS (SELECT s.*, coalesce(g0, m1.m) AS g1 FROM s LEFT JOIN m1 ON s.artist_name = m1.k),
m2 AS (SELECT lyricist AS k, g1 AS m FROM (SELECT lyricist, g1, row_number() OVER (PARTITION BY lyricist ORDER BY count(*) DESC, g1) rn
       FROM s1 WHERE lyricist IS NOT NULL AND g1 IS NOT NULL GROUP BY lyricist, g1) WHERE rn = 1),
s2 AS (SELECT s1.*, coalesce(g1, m2.m) AS g2 FROM s1 LEFT JOIN m2 ON s1.lyricist = m2.k),
m3 AS (SELECT composer AS k, g2 AS m FROM (SELECT composer, g2, row_number() OVER (PARTITION BY composer ORDER BY count(*) DESC, g2) rn
       FROM s2 WHERE composer IS NOT NULL AND g2 IS NOT NULL GROUP BY composer, g2) WHERE rn = 1),
s3 AS (SELECT s2.*, coalesce(g2, m3.m) AS g3 FROM s2 LEFT JOIN m3 ON s2.composer = m3.k)
SELECT song_id, g3 AS genre_id_1,
       CASE WHEN g0 IS NOT NULL THEN 'original' WHEN g1 IS NOT NULL THEN 'artist_name'
            WHEN g2 IS NOT NULL THEN 'lyricist' WHEN g3 IS NOT NULL THEN 'composer' END AS filled_by
FROM s3
