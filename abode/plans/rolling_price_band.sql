WITH d AS (SELECT DISTINCT listing_id, price, CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_ts FROM listings),
f AS (SELECT listing_id, created_ts, count(price) OVER w AS n, sum(price) OVER w AS s, min(price) OVER w AS lo, max(price) OVER w AS hi,
             median(price) OVER w AS med, stddev_samp(price) OVER w AS sd, var_samp(price) OVER w AS v,
             count(*) OVER w AS frame_rows, avg(coalesce(price, 0)) OVER w AS filled
      FROM d WHERE created_ts IS NOT NULL
      WINDOW w AS (ORDER BY created_ts, listing_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT listing_id, created_ts, n AS price_count_7,
       CASE WHEN n >= 5 THEN s::DOUBLE END AS price_sum_7, CASE WHEN n >= 5 THEN lo END AS price_min_7,
       CASE WHEN n >= 5 THEN hi END AS price_max_7, CASE WHEN n >= 5 THEN med END AS price_median_7,
       CASE WHEN n >= 5 THEN sd END AS price_std_7, CASE WHEN n >= 5 THEN v END AS price_var_7,
       CASE WHEN frame_rows >= 5 THEN filled END AS price_mean_filled_7
FROM f
