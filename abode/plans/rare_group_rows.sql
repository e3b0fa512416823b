WITH d AS (SELECT DISTINCT * FROM listings),
lab AS (SELECT *, CASE interest_level WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 END AS code, substr(md5('123:' || CAST(listing_id AS VARCHAR)), 1, 4) < '3333' AS holdout FROM d WHERE interest_level IN ('low', 'medium', 'high')),
fit AS (SELECT * FROM lab WHERE NOT holdout),
probe AS (SELECT * FROM lab WHERE holdout),
common AS (SELECT manager_id FROM fit WHERE manager_id IS NOT NULL GROUP BY manager_id HAVING count(price) >= 10)
SELECT listing_id, manager_id, price, CAST(code AS INTEGER) AS interest_code
FROM fit
WHERE manager_id IS NULL OR manager_id NOT IN (SELECT manager_id FROM common)
