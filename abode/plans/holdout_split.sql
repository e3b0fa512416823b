SELECT DISTINCT listing_id,
       substr(md5('123:' || CAST(listing_id AS VARCHAR)), 1, 4) < '3333' AS holdout
FROM listings
