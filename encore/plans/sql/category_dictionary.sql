-- Dictionary of play and song categories coded by first appearance in the play log.
WITH j AS (
  SELECT p.row_id, p.msno, p.song_id, p.source_system_tab, p.source_screen_name, p.source_type,
         s.artist_name, s.composer, s.lyricist, s.language
  FROM plays p LEFT JOIN songs s ON p.song_id = s.song_id),
l AS (
  SELECT 'msno' AS column_name, CAST(msno AS VARCHAR) AS value, row_id FROM j
  UNION ALL SELECT 'song_id' AS column_name, CAST(song_id AS VARCHAR) AS value, row_id FROM j
  UNION ALL SELECT 'source_system_tab' AS column_name, CAST(source_system_tab AS VARCHAR) AS value, row_id FROM j
  UNION ALL SELECT 'source_screen_name' AS column_name, CAST(source_screen_name AS VARCHAR) AS value, row_id FROM j
  UNION ALL SELECT 'source_type' AS column_name, CAST(source_type AS VARCHAR) AS value, row_id FROM j
  UNION ALL SELECT 'artist_name' AS column_name, CAST(artist_name AS VARCHAR) AS value, row_id FROM j
  UNION ALL SELECT 'composer' AS column_name, CAST(composer AS VARCHAR) AS value, row_id FROM j
  UNION ALL SELECT 'lyricist' AS column_name, CAST(lyricist AS VARCHAR) AS value, row_id FROM j
  UNION ALL SELECT 'language' AS column_name, CAST(language AS VARCHAR) AS value, row_id FROM j),
f AS (SELECT column_name, value, min(row_id) AS first FROM l WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY first, value)::INTEGER AS code, value FROM f
