-- Plays and replay rate of songs in their first seven days after their first play, and later.
WITH t AS (SELECT song_id, played_at, target FROM plays WHERE played_at IS NOT NULL),
f AS (SELECT song_id, min(played_at) AS first FROM t GROUP BY song_id)
SELECT CASE WHEN epoch_us(t.played_at) - epoch_us(f.first) < 604800000000 THEN 'first_week' ELSE 'later' END AS phase,
       count(*)::BIGINT AS plays, count(DISTINCT t.song_id)::BIGINT AS songs,
       count(*) FILTER (WHERE t.target = 1)::BIGINT AS replays,
       (count(*) FILTER (WHERE t.target = 1))::DOUBLE / count(*) AS replay_rate
FROM t JOIN f ON t.song_id = f.song_id GROUP BY 1
