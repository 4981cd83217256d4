-- Replay rate by membership tenure at play time (days from registration to the play's UTC date).
WITH m AS (
  SELECT msno, any_value(CASE WHEN regexp_full_match(registration_init_time::VARCHAR, '[0-9]{8}')
                    THEN try_strptime(registration_init_time::VARCHAR, '%Y%m%d')::DATE END) AS reg
  FROM members GROUP BY msno),
j AS (
  SELECT p.msno, p.target, (p.played_at AT TIME ZONE 'UTC')::DATE - m.reg AS d
  FROM plays p LEFT JOIN m ON p.msno = m.msno)
SELECT CASE WHEN d >= 730 THEN '2_years_plus' WHEN d >= 365 THEN '1_to_2_years'
            WHEN d >= 180 THEN '180_to_364_days' WHEN d >= 30 THEN '30_to_179_days'
            WHEN d >= 0 THEN 'under_30_days' ELSE 'unknown' END AS tenure_band,
       count(*)::BIGINT AS plays, count(DISTINCT msno)::BIGINT AS listeners,
       count(*) FILTER (WHERE target = 1)::BIGINT AS replays,
       (count(*) FILTER (WHERE target = 1))::DOUBLE / count(*) AS replay_rate
FROM j GROUP BY 1
