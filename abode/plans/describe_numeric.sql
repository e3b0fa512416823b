WITH d AS (SELECT DISTINCT * FROM listings),
v AS (
  SELECT 'price' AS column_name, CAST(price AS DOUBLE) AS x FROM d
  UNION ALL SELECT 'bedrooms', CAST(bedrooms AS DOUBLE) FROM d
  UNION ALL SELECT 'bathrooms', bathrooms FROM d
  UNION ALL SELECT 'latitude', latitude FROM d
  UNION ALL SELECT 'longitude', longitude FROM d
)
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max
FROM v GROUP BY column_name
