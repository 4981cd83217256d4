-- The hundred most played songs, ties by song id.
WITH per_song AS (
  SELECT song_id, count(*)::BIGINT AS plays, count(DISTINCT msno)::BIGINT AS listeners,
         avg(CASE WHEN target = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS replay_rate
  FROM plays GROUP BY song_id),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY plays DESC, song_id ASC)::INTEGER AS rank FROM per_song)
SELECT r.rank, r.song_id, r.plays, r.listeners, s.artist_name, r.replay_rate
FROM ranked r LEFT JOIN songs s ON r.song_id = s.song_id
WHERE r.rank <= 100
