WITH d AS (SELECT DISTINCT * FROM listings),
lab AS (SELECT *, CASE interest_level WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 END AS code, substr(md5('123:' || CAST(listing_id AS VARCHAR)), 1, 4) < '3333' AS holdout FROM d WHERE interest_level IN ('low', 'medium', 'high')),
fit AS (SELECT * FROM lab WHERE NOT holdout),
probe AS (SELECT * FROM lab WHERE holdout),
m AS (SELECT manager_id AS k, count(*) AS n, count(price) AS s FROM fit GROUP BY manager_id),
b AS (SELECT building_id AS k, count(*) AS n, count(price) AS s FROM fit GROUP BY building_id),
per AS (SELECT 'manager_id' AS group_key, * FROM m UNION ALL SELECT 'building_id', * FROM b)
SELECT group_key,
       count(k) AS groups,
       count(*) FILTER (WHERE k IS NOT NULL AND s >= 10) AS common_groups,
       count(k) - count(*) FILTER (WHERE k IS NOT NULL AND s >= 10) AS rare_groups,
       coalesce(sum(n) FILTER (WHERE k IS NULL OR s < 10), 0) AS rare_rows
FROM per GROUP BY group_key
