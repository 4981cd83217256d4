-- Songs connected by equal recording codes, or by equal artists and names, with the first song of each group.
WITH RECURSIVE k AS (
  SELECT s.song_id, s.song_row_id, upper(regexp_replace(e.isrc, '[- ]', '', 'g')) AS code,
         nullif(trim(lower(s.artist_name)), '') AS artist, nullif(trim(lower(e.name)), '') AS name
  FROM songs s LEFT JOIN song_extra e ON s.song_id = e.song_id),
l AS (
  SELECT a.song_id AS a, b.song_id AS b FROM k a JOIN k b ON a.code = b.code AND regexp_full_match(a.code, '[A-Z]{2}[A-Z0-9]{3}[0-9]{7}')
  UNION SELECT a.song_id, b.song_id FROM k a JOIN k b ON a.artist = b.artist AND a.name = b.name),
r AS (SELECT song_id AS a, song_id AS b FROM songs UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a)
SELECT r.a AS song_id, arg_min(s.song_id, s.song_row_id) AS main_song_id, count(*) AS songs
FROM r JOIN songs s ON s.song_id = r.b GROUP BY r.a
