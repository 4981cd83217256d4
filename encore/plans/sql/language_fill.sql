-- Language (-1 as unknown) filled from the same lyricist, then the same recording region.
WITH s AS (
  SELECT s.song_id, s.lyricist, substr(e.isrc, 1, 2) AS region, nullif(s.language, -1) AS l0
  FROM songs s LEFT JOIN song_extra e ON s.song_id = e.song_id),
m1 AS (SELECT lyricist AS k, l0 AS m FROM (SELECT lyricist, l0, row_number() OVER (PARTITION BY lyricist ORDER BY count(*) DESC, l0) rn
       FROM s WHERE lyricist IS NOT NULL AND l0 IS NOT NULL GROUP BY lyricist, l0) WHERE rn = 1),
s1 AS (SELECT s.*, coalesce(l0, m1.m) AS l1 FROM s LEFT JOIN m1 ON s.lyricist = m1.k),
m2 AS (SELECT region AS k, l1 AS m FROM (SELECT region, l1, row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, l1) rn
       FROM s1 WHERE region IS NOT NULL AND l1 IS NOT NULL GROUP BY region, l1) WHERE rn = 1),
s2 AS (SELECT s1.*, coalesce(l1, m2.m) AS l2 FROM s1 LEFT JOIN m2 ON s1.region = m2.k)
SELECT song_id, l2::INTEGER AS language,
       CASE WHEN l0 IS NOT NULL THEN 'original' WHEN l1 IS NOT NULL THEN 'lyricist'
            WHEN l2 IS NOT NULL THEN 'region' END AS filled_by
FROM s2
