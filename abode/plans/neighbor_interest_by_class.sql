WITH d AS (SELECT DISTINCT * FROM listings),
lab AS (SELECT *, CASE interest_level WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 END AS code, substr(md5('123:' || CAST(listing_id AS VARCHAR)), 1, 4) < '3333' AS holdout FROM d WHERE interest_level IN ('low', 'medium', 'high')),
fit AS (SELECT * FROM lab WHERE NOT holdout),
probe AS (SELECT * FROM lab WHERE holdout),
inc AS (
  SELECT p.listing_id, p.interest_level, avg(f.code) AS interest_nbr_mean
  FROM lab p
  LEFT JOIN lab f
    ON p.latitude IS NOT NULL AND p.longitude IS NOT NULL
   AND f.latitude IS NOT NULL AND f.longitude IS NOT NULL
   AND greatest(abs(p.latitude - f.latitude), abs(p.longitude - f.longitude)) < 0.001
  GROUP BY p.listing_id, p.interest_level
),
classes AS (SELECT * FROM (VALUES ('low'), ('medium'), ('high')) t(interest_level))
SELECT c.interest_level, count(i.listing_id) AS listings, avg(i.interest_nbr_mean) AS mean_nbr_interest
FROM classes c LEFT JOIN inc i ON i.interest_level = c.interest_level
GROUP BY c.interest_level
