SELECT DISTINCT listing_id, bathrooms, bedrooms, price,
       bathrooms AS feature_bathrooms, bedrooms AS feature_bedrooms, price AS feature_price
FROM listings
