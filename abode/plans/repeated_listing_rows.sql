WITH r AS (SELECT listing_id, count(*) AS copies FROM listings GROUP BY listing_id HAVING count(*) > 1),
v AS (SELECT listing_id, count(*) AS variants FROM (SELECT DISTINCT * FROM listings) GROUP BY listing_id)
SELECT r.listing_id, r.copies, v.variants = 1 AS identical FROM r JOIN v USING (listing_id)
