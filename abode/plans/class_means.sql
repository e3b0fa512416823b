WITH d AS (SELECT DISTINCT * FROM listings)
SELECT interest_level, count(*) AS listings, avg(bathrooms) AS mean_bathrooms, avg(bedrooms) AS mean_bedrooms,
       avg(price) AS mean_price, avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM d WHERE interest_level IN ('low', 'medium', 'high')
GROUP BY interest_level
