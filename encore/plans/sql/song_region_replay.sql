-- Plays, songs, listeners and replay rate by upper-cased recording region.
SELECT upper(substr(e.isrc, 1, 2)) AS region, count(*)::BIGINT AS plays,
       count(DISTINCT p.song_id)::BIGINT AS songs, count(DISTINCT p.msno)::BIGINT AS listeners,
       avg(CASE WHEN p.target = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS replay_rate
FROM plays p LEFT JOIN song_extra e ON p.song_id = e.song_id
GROUP BY 1
