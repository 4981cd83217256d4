-- Every play with its song's and member's attributes.
SELECT p.row_id, p.msno, p.song_id, p.target, s.song_length, s.genre_ids, s.artist_name, s.language,
       m.city, m.bd, m.gender
FROM plays p LEFT JOIN songs s ON p.song_id = s.song_id LEFT JOIN members m ON p.msno = m.msno
