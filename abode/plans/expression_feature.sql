SELECT DISTINCT listing_id,
       CAST(bedrooms * pow(bathrooms, 2) - bedrooms AS DOUBLE) AS feature_room_bath_expr
FROM listings
