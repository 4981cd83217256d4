-- Plays and distinct partners per user and per song.
SELECT 'user' AS entity, msno AS id, count(*)::BIGINT AS plays, count(DISTINCT song_id)::BIGINT AS partners
FROM plays GROUP BY msno
UNION ALL
SELECT 'song', song_id, count(*)::BIGINT, count(DISTINCT msno)::BIGINT FROM plays GROUP BY song_id
