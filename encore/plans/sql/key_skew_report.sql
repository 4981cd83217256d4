-- Users and songs holding at least one percent of all plays.
WITH n AS (SELECT count(*) AS total FROM plays)
SELECT 'msno' AS key_column, msno AS key, count(*)::BIGINT AS plays, count(*)::DOUBLE / max(n.total) AS share
FROM plays, n GROUP BY msno HAVING count(*) >= 0.01 * max(n.total)
UNION ALL
SELECT 'song_id', song_id, count(*)::BIGINT, count(*)::DOUBLE / max(n.total)
FROM plays, n GROUP BY song_id HAVING count(*) >= 0.01 * max(n.total)
