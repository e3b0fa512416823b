SELECT listing_id, row_key, bathrooms, bedrooms, price, latitude, longitude, manager_id, building_id, created,
       features, photos, description, display_address, street_address, interest_level, true AS is_fit
FROM listings
UNION ALL
SELECT listing_id, row_key, bathrooms, bedrooms, price, latitude, longitude, manager_id, building_id, created,
       features, photos, description, display_address, street_address, NULL, false
FROM new_listings
