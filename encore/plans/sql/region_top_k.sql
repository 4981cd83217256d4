-- The fifteen recording regions with most catalogue songs, ties by code.
WITH r AS (
  SELECT substr(e.isrc, 1, 2) AS region FROM songs s LEFT JOIN song_extra e ON s.song_id = e.song_id),
c AS (SELECT region, count(*)::BIGINT AS songs FROM r WHERE region IS NOT NULL GROUP BY region),
k AS (SELECT *, row_number() OVER (ORDER BY songs DESC, region ASC)::INTEGER AS rank FROM c)
SELECT rank, region, songs FROM k WHERE rank <= 15
