-- Replay rate per value of each context column, null as its own value.
SELECT column_name, value, count(*)::BIGINT AS plays,
       sum(CASE WHEN target = 1 THEN 1 ELSE 0 END)::BIGINT AS replays,
       sum(CASE WHEN target = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS replay_rate
FROM (
  SELECT 'source_system_tab' AS column_name, source_system_tab AS value, target FROM plays
  UNION ALL SELECT 'source_screen_name', source_screen_name, target FROM plays
  UNION ALL SELECT 'source_type', source_type, target FROM plays
) t
GROUP BY column_name, value
