-- Users by play count in power-of-two buckets.
WITH u AS (SELECT msno, count(*) AS c FROM plays GROUP BY msno)
SELECT (1::BIGINT << (length(bin(c)) - 1)::INTEGER)::BIGINT AS bucket_lower,
       count(*)::BIGINT AS users, sum(c)::BIGINT AS plays
FROM u GROUP BY 1
