-- Members, active members, plays and replay rate by registration year.
WITH u AS (
  SELECT msno, count(*) AS plays, sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS replays
  FROM plays GROUP BY msno),
m AS (SELECT msno, (registration_init_time // 10000)::INTEGER AS registration_year FROM members),
member_side AS (
  SELECT m.registration_year, count(*)::BIGINT AS members,
         count(CASE WHEN u.plays > 0 THEN 1 END)::BIGINT AS active
  FROM m LEFT JOIN u ON m.msno = u.msno GROUP BY 1),
play_side AS (
  SELECT d.registration_year, coalesce(sum(u.plays), 0)::BIGINT AS plays,
         coalesce(sum(u.replays), 0)::BIGINT AS replays
  FROM (SELECT DISTINCT registration_year, msno FROM m) d LEFT JOIN u ON d.msno = u.msno GROUP BY 1)
SELECT a.registration_year, a.members, a.active, b.plays,
       CASE WHEN b.plays = 0 THEN NULL ELSE b.replays::DOUBLE / b.plays END AS replay_rate
FROM member_side a JOIN play_side b ON a.registration_year = b.registration_year
