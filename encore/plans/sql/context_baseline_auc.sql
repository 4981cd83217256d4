-- AUC of scoring each play by its source type's replay rate; ties count half.
WITH rates AS (
  SELECT source_type, avg(CASE WHEN target = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS score
  FROM plays GROUP BY source_type),
scored AS (
  SELECT p.target, r.score FROM plays p JOIN rates r ON p.source_type IS NOT DISTINCT FROM r.source_type),
per_score AS (
  SELECT score, sum(CASE WHEN target = 1 THEN 1 ELSE 0 END)::DOUBLE AS pos,
         sum(CASE WHEN target = 1 THEN 0 ELSE 1 END)::DOUBLE AS neg
  FROM scored GROUP BY score),
cum AS (
  SELECT score, pos, neg,
         coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score)
SELECT sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS auc
FROM cum
