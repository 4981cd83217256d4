-- Users, songs and contexts coded by order of first appearance; null is 0.
WITH c_msno AS (SELECT msno AS v, row_number() OVER (ORDER BY min(row_id), msno)::INTEGER AS code FROM plays WHERE msno IS NOT NULL GROUP BY msno),
c_song_id AS (SELECT song_id AS v, row_number() OVER (ORDER BY min(row_id), song_id)::INTEGER AS code FROM plays WHERE song_id IS NOT NULL GROUP BY song_id),
c_source_system_tab AS (SELECT source_system_tab AS v, row_number() OVER (ORDER BY min(row_id), source_system_tab)::INTEGER AS code FROM plays WHERE source_system_tab IS NOT NULL GROUP BY source_system_tab),
c_source_screen_name AS (SELECT source_screen_name AS v, row_number() OVER (ORDER BY min(row_id), source_screen_name)::INTEGER AS code FROM plays WHERE source_screen_name IS NOT NULL GROUP BY source_screen_name),
c_source_type AS (SELECT source_type AS v, row_number() OVER (ORDER BY min(row_id), source_type)::INTEGER AS code FROM plays WHERE source_type IS NOT NULL GROUP BY source_type)
SELECT p.row_id, CASE WHEN p.msno IS NULL THEN 0 ELSE c_msno.code END::INTEGER AS msno_code, CASE WHEN p.song_id IS NULL THEN 0 ELSE c_song_id.code END::INTEGER AS song_code, CASE WHEN p.source_system_tab IS NULL THEN 0 ELSE c_source_system_tab.code END::INTEGER AS tab_code, CASE WHEN p.source_screen_name IS NULL THEN 0 ELSE c_source_screen_name.code END::INTEGER AS screen_code, CASE WHEN p.source_type IS NULL THEN 0 ELSE c_source_type.code END::INTEGER AS type_code
FROM plays p LEFT JOIN c_msno ON p.msno = c_msno.v LEFT JOIN c_song_id ON p.song_id = c_song_id.v LEFT JOIN c_source_system_tab ON p.source_system_tab = c_source_system_tab.v LEFT JOIN c_source_screen_name ON p.source_screen_name = c_source_screen_name.v LEFT JOIN c_source_type ON p.source_type = c_source_type.v
