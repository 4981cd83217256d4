-- Row ids delivered more than once, with copy count and whether all copies agree.
WITH v AS (
  SELECT row_id, msno, song_id, source_system_tab, source_screen_name, source_type, target, played_at, logged_at,
         count(*) AS n
  FROM plays GROUP BY ALL)
SELECT row_id, sum(n)::BIGINT AS copies, count(*) = 1 AS identical
FROM v GROUP BY row_id HAVING sum(n) > 1
