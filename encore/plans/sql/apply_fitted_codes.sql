-- Codes fitted on plays logged before May 2026, applied to the later plays; unseen values get null.
WITH fit AS (SELECT * FROM plays WHERE logged_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'),
a AS (SELECT * FROM plays WHERE logged_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00'),
c_msno AS (SELECT msno AS v, row_number() OVER (ORDER BY min(row_id), msno)::INTEGER AS code FROM fit WHERE msno IS NOT NULL GROUP BY msno),
c_song_id AS (SELECT song_id AS v, row_number() OVER (ORDER BY min(row_id), song_id)::INTEGER AS code FROM fit WHERE song_id IS NOT NULL GROUP BY song_id),
c_source_type AS (SELECT source_type AS v, row_number() OVER (ORDER BY min(row_id), source_type)::INTEGER AS code FROM fit WHERE source_type IS NOT NULL GROUP BY source_type)
SELECT a.row_id, CASE WHEN a.msno IS NULL THEN 0 ELSE c_msno.code END::INTEGER AS msno_code, CASE WHEN a.song_id IS NULL THEN 0 ELSE c_song_id.code END::INTEGER AS song_code, CASE WHEN a.source_type IS NULL THEN 0 ELSE c_source_type.code END::INTEGER AS type_code
FROM a LEFT JOIN c_msno ON a.msno = c_msno.v LEFT JOIN c_song_id ON a.song_id = c_song_id.v LEFT JOIN c_source_type ON a.source_type = c_source_type.v
