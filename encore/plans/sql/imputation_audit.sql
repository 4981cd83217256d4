-- Missing main genre and language counts before and after each fill step.
WITH s AS (
  SELECT s.*, e.name, substr(e.isrc, 1, 2) AS region, nullif(s.language, -1) AS l0,
         CASE WHEN regexp_full_match(regexp_replace(split_part(s.genre_ids, '|', 1), '^\s+|\s+$', '', 'g'), '[0-9]+')
              THEN TRY_CAST(regexp_replace(split_part(s.genre_ids, '|', 1), '^\s+|\s+$', '', 'g') AS INTEGER) END AS g0
  FROM songs s LEFT JOIN song_extra e ON s.song_id = e.song_id),
m1 AS (SELECT artist_name AS k, g0 AS m FROM (SELECT artist_name, g0, row_number() OVER (PARTITION BY artist_name ORDER BY count(*) DESC, g0) rn
       FROM s WHERE artist_name IS NOT NULL AND g0 IS NOT NULL GROUP BY artist_name, g0) WHERE rn = 1),
s1 AS (SELECT s.*, coalesce(g0, m1.m) AS g1 FROM s LEFT JOIN m1 ON s.artist_name = m1.k),
m2 AS (SELECT lyricist AS k, g1 AS m FROM (SELECT lyricist, g1, row_number() OVER (PARTITION BY lyricist ORDER BY count(*) DESC, g1) rn
       FROM s1 WHERE lyricist IS NOT NULL AND g1 IS NOT NULL GROUP BY lyricist, g1) WHERE rn = 1),
s2 AS (SELECT s1.*, coalesce(g1, m2.m) AS g2 FROM s1 LEFT JOIN m2 ON s1.lyricist = m2.k),
m3 AS (SELECT composer AS k, g2 AS m FROM (SELECT composer, g2, row_number() OVER (PARTITION BY composer ORDER BY count(*) DESC, g2) rn
       FROM s2 WHERE composer IS NOT NULL AND g2 IS NOT NULL GROUP BY composer, g2) WHERE rn = 1),
s3 AS (SELECT s2.*, coalesce(g2, m3.m) AS g3 FROM s2 LEFT JOIN m3 ON s2.composer = m3.k),
n1 AS (SELECT lyricist AS k, l0 AS m FROM (SELECT lyricist, l0, row_number() OVER (PARTITION BY lyricist ORDER BY count(*) DESC, l0) rn
       FROM s3 WHERE lyricist IS NOT NULL AND l0 IS NOT NULL GROUP BY lyricist, l0) WHERE rn = 1),
s4 AS (SELECT s3.*, coalesce(l0, n1.m) AS l1 FROM s3 LEFT JOIN n1 ON s3.lyricist = n1.k),
n2 AS (SELECT region AS k, l1 AS m FROM (SELECT region, l1, row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, l1) rn
       FROM s4 WHERE region IS NOT NULL AND l1 IS NOT NULL GROUP BY region, l1) WHERE rn = 1),
f AS (SELECT s4.*, coalesce(l1, n2.m) AS l2 FROM s4 LEFT JOIN n2 ON s4.region = n2.k)
SELECT * FROM (VALUES
  (1, 'genre_id_1', 'initial', (SELECT count(*) FROM f WHERE g0 IS NULL)),
  (2, 'genre_id_1', 'by_artist', (SELECT count(*) FROM f WHERE g1 IS NULL)),
  (3, 'genre_id_1', 'by_lyricist', (SELECT count(*) FROM f WHERE g2 IS NULL)),
  (4, 'genre_id_1', 'by_composer', (SELECT count(*) FROM f WHERE g3 IS NULL)),
  (5, 'language', 'initial', (SELECT count(*) FROM f WHERE l0 IS NULL)),
  (6, 'language', 'by_lyricist', (SELECT count(*) FROM f WHERE l1 IS NULL)),
  (7, 'language', 'by_region', (SELECT count(*) FROM f WHERE l2 IS NULL))
) t(step_no, column_name, step, missing)
