-- Plays whose user has no member row or whose song has no catalogue row.
SELECT p.row_id, p.msno, p.song_id,
       p.msno NOT IN (SELECT msno FROM members) AS no_member,
       p.song_id NOT IN (SELECT song_id FROM songs) AS no_song
FROM plays p
WHERE p.msno NOT IN (SELECT msno FROM members) OR p.song_id NOT IN (SELECT song_id FROM songs)
