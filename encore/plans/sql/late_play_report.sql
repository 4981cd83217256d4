-- Per UTC event day: plays, late, very late, clock-ahead arrivals and the largest delay in seconds.
WITH r AS (SELECT DISTINCT ON (row_id) * FROM plays),
d AS (
  SELECT (played_at AT TIME ZONE 'UTC')::DATE AS day,
         epoch_us(logged_at) - epoch_us(played_at) AS dl
  FROM r)
SELECT day, count(*)::BIGINT AS plays,
       count(*) FILTER (WHERE dl > 3600000000)::BIGINT AS late,
       count(*) FILTER (WHERE dl > 172800000000)::BIGINT AS very_late,
       count(*) FILTER (WHERE dl < 0)::BIGINT AS ahead,
       trunc(max(dl) / 1000000.0)::BIGINT AS max_delay_seconds
FROM d GROUP BY day
