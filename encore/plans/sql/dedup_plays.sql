-- One row per distinct record; copies are identical.
SELECT DISTINCT row_id, msno, song_id, source_system_tab, source_screen_name, source_type, target, played_at, logged_at
FROM plays
