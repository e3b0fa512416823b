SELECT DISTINCT listing_id, interest_level,
       CAST(CASE interest_level WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 END AS INTEGER) AS interest_code
FROM listings
