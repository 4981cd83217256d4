-- Context columns coded 0, 1, ... in code-point order of their distinct values.
WITH t AS (SELECT DISTINCT source_system_tab AS v FROM plays WHERE source_system_tab IS NOT NULL),
s AS (SELECT DISTINCT source_screen_name AS v FROM plays WHERE source_screen_name IS NOT NULL),
y AS (SELECT DISTINCT source_type AS v FROM plays WHERE source_type IS NOT NULL),
tc AS (SELECT v, (row_number() OVER (ORDER BY v COLLATE "binary") - 1)::INTEGER AS c FROM t),
sc AS (SELECT v, (row_number() OVER (ORDER BY v COLLATE "binary") - 1)::INTEGER AS c FROM s),
yc AS (SELECT v, (row_number() OVER (ORDER BY v COLLATE "binary") - 1)::INTEGER AS c FROM y)
SELECT p.row_id, tc.c AS tab_code, sc.c AS screen_code, yc.c AS type_code
FROM plays p LEFT JOIN tc ON p.source_system_tab = tc.v LEFT JOIN sc ON p.source_screen_name = sc.v
LEFT JOIN yc ON p.source_type = yc.v
