WITH d AS (SELECT DISTINCT listing_id, price FROM listings),
b AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 11) t(i)),
c AS (
  SELECT CAST(least(floor(price / 1000.0) + 1, 10) AS INTEGER) AS bin, count(*) AS n
  FROM d WHERE price >= 0 AND price <= 10000 GROUP BY 1
)
SELECT b.bin, CAST(1000 * (b.bin - 1) AS BIGINT) AS lower, CAST(1000 * b.bin AS BIGINT) AS upper,
       coalesce(c.n, 0) AS listings
FROM b LEFT JOIN c ON c.bin = b.bin
