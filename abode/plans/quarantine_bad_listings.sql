WITH d AS (SELECT DISTINCT listing_id, interest_level, created FROM listings),
c AS (
  SELECT listing_id, interest_level, created,
         interest_level IS NULL OR interest_level NOT IN ('low', 'medium', 'high') AS bad_label,
         (CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END) IS NULL AS bad_created
  FROM d
)
SELECT * FROM c WHERE bad_label OR bad_created
