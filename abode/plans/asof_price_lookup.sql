WITH d AS (SELECT DISTINCT * FROM listings),
lab AS (SELECT *, CASE interest_level WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 END AS code, substr(md5('123:' || CAST(listing_id AS VARCHAR)), 1, 4) < '3333' AS holdout FROM d WHERE interest_level IN ('low', 'medium', 'high')),
fit AS (SELECT * FROM lab WHERE NOT holdout),
probe AS (SELECT * FROM lab WHERE holdout),
tfit AS (SELECT listing_id, CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_ts, price FROM fit),
tf AS (SELECT * FROM tfit WHERE created_ts IS NOT NULL),
tp AS (SELECT listing_id, CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_ts FROM probe),
pf AS (SELECT * FROM tf WHERE price IS NOT NULL),
ranked AS (
  SELECT p.listing_id, f.price, f.created_ts AS fts,
         row_number() OVER (PARTITION BY p.listing_id ORDER BY f.created_ts DESC, f.listing_id DESC) AS rn
  FROM tp p JOIN pf f ON f.created_ts <= p.created_ts
)
SELECT p.listing_id, r.price AS asof_price, r.fts AS asof_created_ts
FROM tp p LEFT JOIN ranked r ON r.listing_id = p.listing_id AND r.rn = 1
