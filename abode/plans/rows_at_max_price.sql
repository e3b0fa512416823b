WITH d AS (SELECT DISTINCT listing_id, price, latitude, longitude FROM listings),
m AS (SELECT * FROM d WHERE price = (SELECT max(price) FROM d))
SELECT listing_id, price, latitude, longitude, listing_id = (SELECT min(listing_id) FROM m) AS first FROM m
