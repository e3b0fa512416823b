WITH d AS (SELECT DISTINCT * FROM listings),
lab AS (SELECT *, CASE interest_level WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 END AS code, substr(md5('123:' || CAST(listing_id AS VARCHAR)), 1, 4) < '3333' AS holdout FROM d WHERE interest_level IN ('low', 'medium', 'high')),
fit AS (SELECT * FROM lab WHERE NOT holdout),
probe AS (SELECT * FROM lab WHERE holdout),
pr AS (SELECT listing_id, latitude, longitude, price FROM probe)
SELECT p.listing_id,
       avg(f.code) AS feature_interest_level_mean_nbr_chebyshev,
       avg(f.price) AS feature_price_mean_nbr_chebyshev,
       p.price - avg(f.price) AS feature_price_diff
FROM pr p
LEFT JOIN fit f
  ON p.latitude IS NOT NULL AND p.longitude IS NOT NULL
 AND f.latitude IS NOT NULL AND f.longitude IS NOT NULL
 AND greatest(abs(p.latitude - f.latitude), abs(p.longitude - f.longitude)) < 0.001 AND greatest(abs(p.latitude - f.latitude), abs(p.longitude - f.longitude)) > 0
GROUP BY p.listing_id, p.price
