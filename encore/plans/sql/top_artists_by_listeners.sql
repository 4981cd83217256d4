-- The fifty artists reaching the most distinct listeners.
WITH per_artist AS (
  SELECT s.artist_name, count(DISTINCT p.msno)::BIGINT AS listeners, count(*)::BIGINT AS plays,
         count(DISTINCT p.song_id)::BIGINT AS songs
  FROM plays p JOIN songs s ON p.song_id = s.song_id
  WHERE s.artist_name IS NOT NULL
  GROUP BY s.artist_name),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY listeners DESC, plays DESC, artist_name ASC)::INTEGER AS rank
  FROM per_artist)
SELECT rank, artist_name, listeners, plays, songs FROM ranked WHERE rank <= 50
