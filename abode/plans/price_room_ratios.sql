SELECT DISTINCT listing_id,
       CASE WHEN price IS NULL OR bedrooms IS NULL THEN NULL
            WHEN bedrooms <> 0 THEN CAST(price AS DOUBLE) / CAST(bedrooms AS DOUBLE)
            WHEN price > 0 THEN CAST('Infinity' AS DOUBLE)
            WHEN price < 0 THEN CAST('-Infinity' AS DOUBLE) END AS feature_price_bedroom_ratio,
       CASE WHEN price IS NULL OR bathrooms IS NULL THEN NULL
            WHEN bathrooms <> 0 THEN CAST(price AS DOUBLE) / bathrooms
            WHEN price > 0 THEN CAST('Infinity' AS DOUBLE)
            WHEN price < 0 THEN CAST('-Infinity' AS DOUBLE) END AS feature_price_bathrooms_ratio
FROM listings
