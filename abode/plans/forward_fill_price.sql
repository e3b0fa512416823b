WITH d AS (SELECT DISTINCT listing_id, price, CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_ts FROM listings)
SELECT listing_id, created_ts, price,
       last_value(price IGNORE NULLS) OVER (ORDER BY created_ts, listing_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_filled
FROM d WHERE created_ts IS NOT NULL
