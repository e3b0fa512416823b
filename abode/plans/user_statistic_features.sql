WITH fit AS (SELECT DISTINCT listing_id, latitude, longitude, manager_id, created, price FROM listings
  WHERE interest_level IN ('low', 'medium', 'high') AND substr(md5('123:' || CAST(listing_id AS VARCHAR)), 1, 4) >= '3333'),
pr AS (SELECT DISTINCT listing_id, latitude, longitude, manager_id, created FROM new_listings),
tf AS (SELECT price, CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS t FROM fit),
tp AS (SELECT listing_id, CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS t FROM pr),
pairs AS (SELECT p.listing_id, f.price, greatest(abs(p.latitude - f.latitude), abs(p.longitude - f.longitude)) AS d
  FROM pr p JOIN fit f ON p.latitude IS NOT NULL AND p.longitude IS NOT NULL AND f.latitude IS NOT NULL AND f.longitude IS NOT NULL
   AND greatest(abs(p.latitude - f.latitude), abs(p.longitude - f.longitude)) < 0.001),
support AS (SELECT manager_id, count(price) >= 10 AS common FROM fit GROUP BY manager_id),
pool AS (SELECT CASE WHEN common THEN manager_id END AS manager_id, price FROM fit JOIN support USING (manager_id)),
nbr AS (SELECT listing_id, exp(avg(CASE WHEN price > 0 THEN ln(price) END)) AS v FROM pairs WHERE d > 0 GROUP BY listing_id),
manager AS (SELECT manager_id, exp(avg(CASE WHEN price > 0 THEN ln(price) END)) AS v FROM pool GROUP BY manager_id),
day AS (SELECT listing_id, exp(avg(CASE WHEN price > 0 THEN ln(price) END)) AS v FROM tp LEFT JOIN tf ON tf.t > tp.t - INTERVAL 1 DAY AND tf.t < tp.t GROUP BY listing_id)
SELECT p.listing_id, nbr.v AS feature_price_geomean_nbr_chebyshev,
       coalesce(m.v, (SELECT v FROM manager WHERE manager_id IS NULL)) AS feature_price_groupby_manager_id_geomean_min_10,
       day.v AS feature_price_geomean_day
FROM pr p LEFT JOIN nbr USING (listing_id) LEFT JOIN day USING (listing_id) LEFT JOIN manager m ON m.manager_id = p.manager_id
