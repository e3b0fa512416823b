SELECT listing_id, row_key, bathrooms, bedrooms, price, latitude, longitude, manager_id, building_id, created,
       CAST(to_json(features) AS VARCHAR) AS features, CAST(to_json(photos) AS VARCHAR) AS photos,
       description, display_address, street_address, interest_level
FROM listings
