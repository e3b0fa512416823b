WITH d AS (SELECT DISTINCT * FROM listings),
lab AS (SELECT *, CASE interest_level WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 END AS code, substr(md5('123:' || CAST(listing_id AS VARCHAR)), 1, 4) < '3333' AS holdout FROM d WHERE interest_level IN ('low', 'medium', 'high')),
fit AS (SELECT * FROM lab WHERE NOT holdout),
probe AS (SELECT * FROM lab WHERE holdout),
tfit AS (SELECT listing_id, CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_ts, price FROM fit),
tf AS (SELECT * FROM tfit WHERE created_ts IS NOT NULL)
SELECT a.listing_id, a.created_ts, avg(b.price) AS price_mean_7d, count(b.price) AS price_rows_7d
FROM tf a
JOIN tf b ON b.created_ts > a.created_ts - INTERVAL 7 DAY AND b.created_ts <= a.created_ts
GROUP BY a.listing_id, a.created_ts
