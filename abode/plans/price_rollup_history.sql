WITH d AS (SELECT DISTINCT * FROM listings),
lab AS (SELECT *, CASE interest_level WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 END AS code, substr(md5('123:' || CAST(listing_id AS VARCHAR)), 1, 4) < '3333' AS holdout FROM d WHERE interest_level IN ('low', 'medium', 'high')),
fit AS (SELECT * FROM lab WHERE NOT holdout),
probe AS (SELECT * FROM lab WHERE holdout),
tfit AS (SELECT listing_id, CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_ts, price FROM fit),
tf AS (SELECT * FROM tfit WHERE created_ts IS NOT NULL),
rolls AS (
  SELECT listing_id, created_ts,
         avg(price) OVER (ORDER BY created_ts, listing_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS roll
  FROM tf
),
tp AS (SELECT listing_id, price, CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_ts FROM probe),
ranked AS (
  SELECT p.listing_id, r.roll,
         row_number() OVER (PARTITION BY p.listing_id ORDER BY r.created_ts DESC, r.listing_id DESC) AS rn
  FROM tp p JOIN rolls r ON r.created_ts <= p.created_ts AND r.roll IS NOT NULL
)
SELECT p.listing_id, r.roll AS feature_price_rollup_7_days, r.roll - p.price AS feature_history_price_diff
FROM tp p LEFT JOIN ranked r ON r.listing_id = p.listing_id AND r.rn = 1
