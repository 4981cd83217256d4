-- Users by the context of their first play; retained if they play in the week starting 30 days after it.
WITH t AS (SELECT *, epoch_us(played_at) AS us FROM plays WHERE played_at IS NOT NULL),
f AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY msno ORDER BY us, row_id) = 1),
u AS (SELECT f.*, (SELECT max(us) FROM t) - f.us >= 37 * 86400000000 AS seen,
             EXISTS (SELECT 1 FROM t WHERE t.msno = f.msno AND t.us - f.us >= 30 * 86400000000
                                       AND t.us - f.us < 37 * 86400000000) AS back FROM f),
v AS (SELECT 'source_system_tab' AS column_name, source_system_tab AS value, seen, back FROM u
      UNION ALL SELECT 'source_screen_name', source_screen_name, seen, back FROM u
      UNION ALL SELECT 'source_type', source_type, seen, back FROM u)
SELECT column_name, value, count(*) AS users, count(*) FILTER (WHERE seen) AS observed,
       count(*) FILTER (WHERE seen AND back) AS retained,
       (count(*) FILTER (WHERE seen AND back))::DOUBLE / nullif(count(*) FILTER (WHERE seen), 0) AS retention
FROM v GROUP BY 1, 2
