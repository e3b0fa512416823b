SELECT DISTINCT listing_id, price AS feature_price, bedrooms AS feature_bedrooms
FROM listings
