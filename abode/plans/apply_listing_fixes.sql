WITH d AS (SELECT DISTINCT * FROM listings),
fx AS (SELECT DISTINCT * FROM listing_fixes),
lp AS (SELECT listing_id, arg_max(price, (fixed_at, fix_id)) AS price FROM fx WHERE price IS NOT NULL GROUP BY listing_id),
lbd AS (SELECT listing_id, arg_max(bedrooms, (fixed_at, fix_id)) AS bedrooms FROM fx WHERE bedrooms IS NOT NULL GROUP BY listing_id),
lba AS (SELECT listing_id, arg_max(bathrooms, (fixed_at, fix_id)) AS bathrooms FROM fx WHERE bathrooms IS NOT NULL GROUP BY listing_id),
lf AS (SELECT listing_id, arg_max(features, (fixed_at, fix_id)) AS features FROM fx WHERE features IS NOT NULL GROUP BY listing_id),
n AS (SELECT listing_id, count(DISTINCT fix_id) AS fixes_applied FROM fx GROUP BY listing_id)
SELECT d.listing_id, d.row_key, coalesce(lba.bathrooms, d.bathrooms) AS bathrooms,
       coalesce(lbd.bedrooms, d.bedrooms) AS bedrooms, coalesce(lp.price, d.price) AS price,
       d.latitude, d.longitude, d.manager_id, d.building_id, d.created,
       coalesce(lf.features, d.features) AS features, d.photos, d.description, d.display_address,
       d.street_address, d.interest_level, coalesce(n.fixes_applied, 0) AS fixes_applied
FROM d
LEFT JOIN lp USING (listing_id) LEFT JOIN lbd USING (listing_id) LEFT JOIN lba USING (listing_id)
LEFT JOIN lf USING (listing_id) LEFT JOIN n USING (listing_id)
