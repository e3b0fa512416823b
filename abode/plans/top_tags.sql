WITH d AS (SELECT DISTINCT * FROM listings),
t AS (SELECT unnest(features) AS tag FROM d),
c AS (SELECT lower(tag) AS tag, count(*) AS occurrences FROM t WHERE tag IS NOT NULL GROUP BY lower(tag))
SELECT CAST(rank AS INTEGER) AS rank, tag, occurrences FROM (
  SELECT row_number() OVER (ORDER BY occurrences DESC, tag ASC) AS rank, tag, occurrences FROM c
) WHERE rank <= 30
