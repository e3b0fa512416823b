WITH d AS (SELECT DISTINCT * FROM listings),
lab AS (SELECT *, CASE interest_level WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 END AS code, substr(md5('123:' || CAST(listing_id AS VARCHAR)), 1, 4) < '3333' AS holdout FROM d WHERE interest_level IN ('low', 'medium', 'high')),
fit AS (SELECT * FROM lab WHERE NOT holdout),
probe AS (SELECT * FROM lab WHERE holdout),
g AS (
  SELECT building_id AS k, avg(price) AS mp, avg(code) AS mc, count(price) AS support
  FROM fit WHERE building_id IS NOT NULL GROUP BY building_id
),
common AS (SELECT * FROM g WHERE support >= 10),
pool AS (
  SELECT avg(price) AS mp, avg(code) AS mc FROM fit
  WHERE building_id IS NULL OR building_id NOT IN (SELECT k FROM common)
)
SELECT p.listing_id,
       coalesce(c.mp, pool.mp) AS feature_price_groupby_building_id_mean_min_10,
       coalesce(c.mc, pool.mc) AS feature_interest_level_groupby_building_id_mean_min_10,
       p.price - coalesce(c.mp, pool.mp) AS feature_building_price_diff
FROM probe p
LEFT JOIN common c ON c.k = p.building_id
CROSS JOIN pool
