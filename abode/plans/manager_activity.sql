WITH d AS (SELECT DISTINCT listing_id, manager_id, created, interest_level FROM listings),
t AS (
  SELECT manager_id, interest_level, CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS ts FROM d
),
w AS (
  SELECT manager_id, count(*) AS listings, count(ts) AS timed_listings,
         count(DISTINCT CASE WHEN ts IS NOT NULL THEN isoyear(ts) || '-' || week(ts) END) AS active_weeks,
         count(*) FILTER (WHERE interest_level IN ('low', 'medium', 'high')) AS labelled,
         count(*) FILTER (WHERE interest_level = 'high') AS high
  FROM t GROUP BY manager_id
)
SELECT manager_id, listings, timed_listings, active_weeks,
       CASE WHEN active_weeks > 0 THEN timed_listings / active_weeks END AS listings_per_week,
       CASE WHEN labelled > 0 THEN high / labelled END AS high_share
FROM w
