-- Songs with at least 100 plays ranked by replay rate, then plays, then id.
WITH per_song AS (
  SELECT song_id, count(*)::BIGINT AS plays,
         sum(CASE WHEN target = 1 THEN 1 ELSE 0 END)::BIGINT AS replays
  FROM plays GROUP BY song_id HAVING count(*) >= 100)
SELECT song_id, plays, replays, replays::DOUBLE / plays AS replay_rate,
       row_number() OVER (ORDER BY replays::DOUBLE / plays DESC, plays DESC, song_id ASC)::INTEGER AS rank
FROM per_song
