WITH d AS (SELECT DISTINCT * FROM listings),
classes AS (SELECT * FROM (VALUES ('low'), ('medium'), ('high')) t(interest_level))
SELECT c.interest_level,
       (SELECT count(*) FROM d WHERE d.interest_level = c.interest_level) AS listings,
       CASE WHEN (SELECT count(*) FROM d) = 0 THEN 0.0
            ELSE (SELECT count(*) FROM d WHERE d.interest_level = c.interest_level) / (SELECT count(*) FROM d) END AS share
FROM classes c
