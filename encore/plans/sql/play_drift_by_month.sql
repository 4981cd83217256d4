-- Per input and month from May 2026 on: share of plays with values unseen before, and distance from the plays before.
WITH s AS (
  SELECT song_id, artist_name, nullif(language, -1) AS language,
         CASE WHEN regexp_full_match(regexp_replace(split_part(genre_ids, '|', 1), '^\s+|\s+$', '', 'g'), '[0-9]+')
              THEN TRY_CAST(regexp_replace(split_part(genre_ids, '|', 1), '^\s+|\s+$', '', 'g') AS INTEGER) END AS genre_id_1
  FROM songs),
p AS (
  SELECT DISTINCT row_id, CASE WHEN logged_at >= '2026-05-01' THEN date_trunc('month', logged_at)::DATE END AS month, plays.msno, plays.song_id,
         source_system_tab, source_screen_name, source_type, artist_name, language, genre_id_1, city, gender, registered_via
  FROM plays LEFT JOIN s ON plays.song_id = s.song_id LEFT JOIN members m ON plays.msno = m.msno),
v AS (
  SELECT month, unnest(['msno', 'song_id', 'source_system_tab', 'source_screen_name', 'source_type', 'artist_name', 'language',
                        'genre_id_1', 'city', 'gender', 'registered_via']) AS column_name,
         unnest([msno, song_id, source_system_tab, source_screen_name, source_type, artist_name, language::VARCHAR,
                 genre_id_1::VARCHAR, city::VARCHAR, gender, registered_via::VARCHAR]) AS value
  FROM p),
c AS (SELECT column_name, month, value, count(*) AS n FROM v GROUP BY ALL),
f AS (SELECT column_name, value, n, n / sum(n) OVER (PARTITION BY column_name) AS share FROM c WHERE month IS NULL),
m AS (SELECT month, column_name, sum(n) AS plays FROM c WHERE month IS NOT NULL GROUP BY ALL),
a AS (SELECT m.month, column_name, m.plays, w.value FROM m JOIN (SELECT DISTINCT column_name, value FROM c) w USING (column_name))
SELECT a.month, a.column_name, any_value(a.plays)::BIGINT AS plays,
       coalesce(sum(c.n) FILTER (f.n IS NULL), 0) / any_value(a.plays) AS unseen_share,
       sum(abs(coalesce(c.n, 0) / a.plays - coalesce(f.share, 0))) / 2 AS distance
FROM a LEFT JOIN c ON c.month = a.month AND c.column_name = a.column_name AND c.value IS NOT DISTINCT FROM a.value
       LEFT JOIN f ON f.column_name = a.column_name AND f.value IS NOT DISTINCT FROM a.value
GROUP BY a.month, a.column_name
