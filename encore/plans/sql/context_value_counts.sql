-- Frequency of each non-null value of the context columns.
SELECT column_name, value, count(*)::BIGINT AS plays
FROM (
  SELECT 'source_system_tab' AS column_name, source_system_tab AS value FROM plays
  UNION ALL SELECT 'source_screen_name', source_screen_name FROM plays
  UNION ALL SELECT 'source_type', source_type FROM plays
) t
WHERE value IS NOT NULL
GROUP BY column_name, value
