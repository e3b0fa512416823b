WITH d AS (SELECT DISTINCT * FROM listings),
lab AS (SELECT *, CASE interest_level WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 END AS code, substr(md5('123:' || CAST(listing_id AS VARCHAR)), 1, 4) < '3333' AS holdout FROM d WHERE interest_level IN ('low', 'medium', 'high')),
fit AS (SELECT * FROM lab WHERE NOT holdout),
probe AS (SELECT * FROM lab WHERE holdout),
g AS (
  SELECT manager_id AS k, avg(price) AS mp, avg(code) AS mc, count(price) AS support
  FROM fit WHERE manager_id IS NOT NULL GROUP BY manager_id
)
SELECT n.listing_id,
       CASE WHEN g.support >= 10 THEN g.mp END AS feature_price_groupby_manager_id_mean_min_10,
       CASE WHEN g.support >= 10 THEN g.mc END AS feature_interest_level_groupby_manager_id_mean_min_10
FROM (SELECT DISTINCT listing_id, manager_id FROM new_listings) n
LEFT JOIN g ON g.k = n.manager_id
