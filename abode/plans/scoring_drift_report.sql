WITH l AS (SELECT DISTINCT true AS is_old, listing_id, bathrooms, bedrooms, price, latitude, longitude, photos, features, manager_id, building_id FROM listings
           UNION ALL SELECT DISTINCT false, listing_id, bathrooms, bedrooms, price, latitude, longitude, photos, features, manager_id, building_id FROM new_listings),
c AS (SELECT is_old, v.* FROM l, LATERAL (VALUES
  ('bathrooms', CASE WHEN isnan((bathrooms)::DOUBLE) THEN NULL ELSE (bathrooms)::DOUBLE END, NULL),
  ('bedrooms', CASE WHEN isnan((bedrooms)::DOUBLE) THEN NULL ELSE (bedrooms)::DOUBLE END, NULL),
  ('price', CASE WHEN isnan((price)::DOUBLE) THEN NULL ELSE (price)::DOUBLE END, NULL),
  ('latitude', CASE WHEN isnan((latitude)::DOUBLE) THEN NULL ELSE (latitude)::DOUBLE END, NULL),
  ('longitude', CASE WHEN isnan((longitude)::DOUBLE) THEN NULL ELSE (longitude)::DOUBLE END, NULL),
  ('photos_len', CASE WHEN isnan((len(photos))::DOUBLE) THEN NULL ELSE (len(photos))::DOUBLE END, NULL),
  ('features_len', CASE WHEN isnan((len(features))::DOUBLE) THEN NULL ELSE (len(features))::DOUBLE END, NULL),
  ('manager_id', NULL, manager_id),
  ('building_id', NULL, building_id)) v(column_name, num, txt)),
u AS (SELECT column_name, num, txt, count(CASE WHEN is_old THEN 1 END) AS o, count(CASE WHEN NOT is_old THEN 1 END) AS n
      FROM c GROUP BY ALL),
p AS (SELECT *, num IS NOT NULL OR txt IS NOT NULL AS present FROM u),
t AS (SELECT column_name,
             sum(CASE WHEN present THEN 0 ELSE o END) / nullif(sum(o), 0) AS old_null_share,
             sum(CASE WHEN present THEN 0 ELSE n END) / nullif(sum(n), 0) AS new_null_share,
             sum(CASE WHEN present AND o = 0 THEN n ELSE 0 END) / nullif(sum(CASE WHEN present THEN n END), 0) AS unseen_share
      FROM p GROUP BY column_name),
s AS (SELECT column_name, sum(o) OVER w / nullif(sum(o) OVER (PARTITION BY column_name), 0)
                          - sum(n) OVER w / nullif(sum(n) OVER (PARTITION BY column_name), 0) AS gap
      FROM p WHERE num IS NOT NULL WINDOW w AS (PARTITION BY column_name ORDER BY num)),
g AS (SELECT column_name, max(abs(gap)) AS distribution_gap FROM s GROUP BY column_name)
SELECT column_name, old_null_share, new_null_share, unseen_share, distribution_gap FROM t LEFT JOIN g USING (column_name)
