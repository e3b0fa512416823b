WITH p AS (SELECT DISTINCT listing_id, CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS ts FROM listings)
SELECT listing_id, CAST(month(ts) AS INTEGER) AS feature_time_month,
       CAST(day(ts) AS INTEGER) AS feature_time_day
FROM p
