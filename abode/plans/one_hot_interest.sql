SELECT DISTINCT listing_id,
       CAST(interest_level = 'low' AS INTEGER) AS is_low,
       CAST(interest_level = 'medium' AS INTEGER) AS is_medium,
       CAST(interest_level = 'high' AS INTEGER) AS is_high
FROM listings
WHERE interest_level IN ('low', 'medium', 'high')
