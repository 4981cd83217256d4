-- Replay rate by age band and gender of members who played.
SELECT CASE WHEN m.bd <= 5 OR m.bd >= 100 THEN 'unknown' WHEN m.bd < 18 THEN 'under_18'
            WHEN m.bd >= 60 THEN '60_plus' ELSE '18_to_59' END AS age_band,
       coalesce(m.gender, 'unknown') AS gender,
       count(*)::BIGINT AS plays, count(DISTINCT p.msno)::BIGINT AS listeners,
       avg(CASE WHEN p.target = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS replay_rate
FROM plays p JOIN members m ON p.msno = m.msno
GROUP BY 1, 2
