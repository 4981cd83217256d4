-- Rows, nulls and blank texts of every column of the four raw tables.
SELECT 'plays' AS table_name, 'row_id' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE row_id IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM plays
UNION ALL
SELECT 'plays' AS table_name, 'msno' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE msno IS NULL)::BIGINT AS nulls, count(CASE WHEN msno IS NOT NULL AND regexp_full_match(msno, '\s*') THEN 1 END)::BIGINT AS blanks FROM plays
UNION ALL
SELECT 'plays' AS table_name, 'song_id' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE song_id IS NULL)::BIGINT AS nulls, count(CASE WHEN song_id IS NOT NULL AND regexp_full_match(song_id, '\s*') THEN 1 END)::BIGINT AS blanks FROM plays
UNION ALL
SELECT 'plays' AS table_name, 'source_system_tab' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE source_system_tab IS NULL)::BIGINT AS nulls, count(CASE WHEN source_system_tab IS NOT NULL AND regexp_full_match(source_system_tab, '\s*') THEN 1 END)::BIGINT AS blanks FROM plays
UNION ALL
SELECT 'plays' AS table_name, 'source_screen_name' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE source_screen_name IS NULL)::BIGINT AS nulls, count(CASE WHEN source_screen_name IS NOT NULL AND regexp_full_match(source_screen_name, '\s*') THEN 1 END)::BIGINT AS blanks FROM plays
UNION ALL
SELECT 'plays' AS table_name, 'source_type' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE source_type IS NULL)::BIGINT AS nulls, count(CASE WHEN source_type IS NOT NULL AND regexp_full_match(source_type, '\s*') THEN 1 END)::BIGINT AS blanks FROM plays
UNION ALL
SELECT 'plays' AS table_name, 'target' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE target IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM plays
UNION ALL
SELECT 'plays' AS table_name, 'played_at' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE played_at IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM plays
UNION ALL
SELECT 'plays' AS table_name, 'logged_at' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE logged_at IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM plays
UNION ALL
SELECT 'members' AS table_name, 'member_row_id' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE member_row_id IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM members
UNION ALL
SELECT 'members' AS table_name, 'msno' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE msno IS NULL)::BIGINT AS nulls, count(CASE WHEN msno IS NOT NULL AND regexp_full_match(msno, '\s*') THEN 1 END)::BIGINT AS blanks FROM members
UNION ALL
SELECT 'members' AS table_name, 'city' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE city IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM members
UNION ALL
SELECT 'members' AS table_name, 'bd' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE bd IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM members
UNION ALL
SELECT 'members' AS table_name, 'gender' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE gender IS NULL)::BIGINT AS nulls, count(CASE WHEN gender IS NOT NULL AND regexp_full_match(gender, '\s*') THEN 1 END)::BIGINT AS blanks FROM members
UNION ALL
SELECT 'members' AS table_name, 'registered_via' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE registered_via IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM members
UNION ALL
SELECT 'members' AS table_name, 'registration_init_time' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE registration_init_time IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM members
UNION ALL
SELECT 'members' AS table_name, 'expiration_date' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE expiration_date IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM members
UNION ALL
SELECT 'songs' AS table_name, 'song_row_id' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE song_row_id IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM songs
UNION ALL
SELECT 'songs' AS table_name, 'song_id' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE song_id IS NULL)::BIGINT AS nulls, count(CASE WHEN song_id IS NOT NULL AND regexp_full_match(song_id, '\s*') THEN 1 END)::BIGINT AS blanks FROM songs
UNION ALL
SELECT 'songs' AS table_name, 'song_length' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE song_length IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM songs
UNION ALL
SELECT 'songs' AS table_name, 'genre_ids' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE genre_ids IS NULL)::BIGINT AS nulls, count(CASE WHEN genre_ids IS NOT NULL AND regexp_full_match(genre_ids, '\s*') THEN 1 END)::BIGINT AS blanks FROM songs
UNION ALL
SELECT 'songs' AS table_name, 'artist_name' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE artist_name IS NULL)::BIGINT AS nulls, count(CASE WHEN artist_name IS NOT NULL AND regexp_full_match(artist_name, '\s*') THEN 1 END)::BIGINT AS blanks FROM songs
UNION ALL
SELECT 'songs' AS table_name, 'composer' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE composer IS NULL)::BIGINT AS nulls, count(CASE WHEN composer IS NOT NULL AND regexp_full_match(composer, '\s*') THEN 1 END)::BIGINT AS blanks FROM songs
UNION ALL
SELECT 'songs' AS table_name, 'lyricist' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE lyricist IS NULL)::BIGINT AS nulls, count(CASE WHEN lyricist IS NOT NULL AND regexp_full_match(lyricist, '\s*') THEN 1 END)::BIGINT AS blanks FROM songs
UNION ALL
SELECT 'songs' AS table_name, 'language' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE language IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM songs
UNION ALL
SELECT 'song_extra' AS table_name, 'song_id' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE song_id IS NULL)::BIGINT AS nulls, count(CASE WHEN song_id IS NOT NULL AND regexp_full_match(song_id, '\s*') THEN 1 END)::BIGINT AS blanks FROM song_extra
UNION ALL
SELECT 'song_extra' AS table_name, 'name' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE name IS NULL)::BIGINT AS nulls, count(CASE WHEN name IS NOT NULL AND regexp_full_match(name, '\s*') THEN 1 END)::BIGINT AS blanks FROM song_extra
UNION ALL
SELECT 'song_extra' AS table_name, 'isrc' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE isrc IS NULL)::BIGINT AS nulls, count(CASE WHEN isrc IS NOT NULL AND regexp_full_match(isrc, '\s*') THEN 1 END)::BIGINT AS blanks FROM song_extra
