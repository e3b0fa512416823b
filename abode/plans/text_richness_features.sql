WITH d AS (SELECT DISTINCT listing_id, description, display_address, street_address FROM listings)
SELECT listing_id,
       len(regexp_extract_all(description, '[^ \t\n\r]+'))::INT AS feature_description_word_count,
       len(regexp_extract_all(display_address, '[^ \t\n\r]+'))::INT AS feature_display_address_word_count,
       len(regexp_extract_all(street_address, '[^ \t\n\r]+'))::INT AS feature_street_address_word_count
FROM d
