SELECT DISTINCT listing_id,
       CAST(len(photos) AS INTEGER) AS feature_photos_len,
       CAST(len(features) AS INTEGER) AS feature_features_len
FROM listings
