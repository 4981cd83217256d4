-- When each play's song was next played by the same user, and whether that was within 30 days.
WITH p AS (SELECT DISTINCT row_id, msno, song_id, played_at FROM plays),
n AS (
  SELECT a.row_id, min(b.played_at) AS next_played_at
  FROM p a JOIN p b ON a.msno = b.msno AND a.song_id = b.song_id AND b.played_at > a.played_at GROUP BY a.row_id)
SELECT p.row_id, p.msno, p.song_id, p.played_at, n.next_played_at,
       CASE WHEN p.played_at + INTERVAL 720 HOURS <= (SELECT max(logged_at) FROM plays)
            THEN coalesce(n.next_played_at <= p.played_at + INTERVAL 720 HOURS, false)::INTEGER END AS label
FROM p LEFT JOIN n ON p.row_id = n.row_id
