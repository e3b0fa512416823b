WITH d AS (SELECT DISTINCT * FROM listings),
lab AS (SELECT *, CASE interest_level WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 END AS code, substr(md5('123:' || CAST(listing_id AS VARCHAR)), 1, 4) < '3333' AS holdout FROM d WHERE interest_level IN ('low', 'medium', 'high')),
fit AS (SELECT * FROM lab WHERE NOT holdout),
probe AS (SELECT * FROM lab WHERE holdout),
per AS (
  SELECT bedrooms, avg(CAST(code = 0 AS DOUBLE)) AS low, avg(CAST(code = 1 AS DOUBLE)) AS medium,
         avg(CAST(code = 2 AS DOUBLE)) AS high
  FROM fit GROUP BY bedrooms
),
allp AS (
  SELECT avg(CAST(code = 0 AS DOUBLE)) AS low, avg(CAST(code = 1 AS DOUBLE)) AS medium,
         avg(CAST(code = 2 AS DOUBLE)) AS high
  FROM fit
)
SELECT count(*) AS holdout_rows,
       avg(-ln(greatest(least(CASE p.code WHEN 0 THEN coalesce(per.low, allp.low)
                                          WHEN 1 THEN coalesce(per.medium, allp.medium)
                                          ELSE coalesce(per.high, allp.high) END, 1.0), 1e-15))) AS log_loss
FROM probe p
LEFT JOIN per ON per.bedrooms IS NOT DISTINCT FROM p.bedrooms
CROSS JOIN allp
