-- Impossible ages nulled and filled with the commonest valid age of the member's city.
WITH c AS (SELECT *, CASE WHEN bd > 5 AND bd < 100 THEN bd END AS v FROM members),
counts AS (SELECT city, v, count(*) AS n FROM c WHERE v IS NOT NULL GROUP BY city, v),
modes AS (SELECT city, v AS m FROM (
  SELECT city, v, row_number() OVER (PARTITION BY city ORDER BY n DESC, v ASC) AS rn FROM counts) WHERE rn = 1)
SELECT c.msno, c.city, coalesce(c.v, modes.m) AS bd, (c.v IS NULL AND modes.m IS NOT NULL) AS filled,
       CASE WHEN coalesce(c.v, modes.m) < 18 THEN 1 WHEN coalesce(c.v, modes.m) >= 60 THEN 3 ELSE 2 END AS age_state
FROM c LEFT JOIN modes ON c.city = modes.city
