WITH d AS (SELECT DISTINCT * FROM listings),
t AS (SELECT unnest(features) AS tag FROM d)
SELECT lower(tag) AS tag, count(*) AS occurrences FROM t WHERE tag IS NOT NULL GROUP BY lower(tag)
