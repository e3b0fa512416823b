WITH d AS (SELECT DISTINCT * FROM listings WHERE interest_level IN ('low', 'medium', 'high')),
pats AS (SELECT * FROM (VALUES
  ('laundry', 'laundry'),
  ('prewar', 'prewar|pre-war'),
  ('petfriendly', '^cats* | cats* |^dogs* | dogs* |^pets*| pets* !no'),
  ('nofee', 'no fee'),
  ('elevator', 'elevator'),
  ('woodenfloor', 'wood'),
  ('gardenpatio', 'garden|patio'),
  ('dishwasher', 'dishwasher'),
  ('fitness', 'fitness'),
  ('diningroom', 'dining'),
  ('pool', 'pool'),
  ('garage', 'garage'),
  ('doorman', 'doorman')) t(flag, pattern)),
classes AS (SELECT * FROM (VALUES ('low'), ('medium'), ('high')) t(interest_level)),
hits AS (
  SELECT p.flag, d.interest_level,
         coalesce(len(list_filter(d.features, lambda x: regexp_matches(lower(x), p.pattern))) > 0, false) AS hit
  FROM d, pats p
)
SELECT p.flag, c.interest_level, count(h.hit) AS listings,
       CASE WHEN count(h.hit) > 0 THEN avg(CAST(h.hit AS INTEGER)) END AS share
FROM pats p CROSS JOIN classes c
LEFT JOIN hits h ON h.flag = p.flag AND h.interest_level = c.interest_level
GROUP BY p.flag, c.interest_level
