WITH d AS (SELECT DISTINCT listing_id, price, bedrooms, manager_id, building_id,
                  price / CASE WHEN bedrooms < 1 THEN 1 ELSE bedrooms END AS ppb FROM listings),
g AS (SELECT *, count(CASE WHEN ppb > 0 THEN 1 END) OVER (PARTITION BY manager_id) >= 10 AND manager_id IS NOT NULL AS big_manager,
             count(CASE WHEN ppb > 0 THEN 1 END) OVER (PARTITION BY building_id) >= 10 AND building_id IS NOT NULL AS big_building FROM d),
k AS (SELECT *, CASE WHEN big_manager THEN manager_id END AS mk, CASE WHEN big_building THEN building_id END AS bk FROM g),
m AS (SELECT mk, quantile_cont(ppb, 0.25) AS q1, quantile_cont(ppb, 0.75) AS q3 FROM k WHERE ppb > 0 GROUP BY mk),
b AS (SELECT bk, quantile_cont(ppb, 0.25) AS q1, quantile_cont(ppb, 0.75) AS q3 FROM k WHERE ppb > 0 GROUP BY bk)
SELECT listing_id, price, bedrooms, ppb AS price_per_bedroom, b.q1 AS building_q1, b.q3 AS building_q3, m.q1 AS manager_q1, m.q3 AS manager_q3
FROM k JOIN m ON k.mk IS NOT DISTINCT FROM m.mk JOIN b ON k.bk IS NOT DISTINCT FROM b.bk
WHERE (ppb < b.q1 / 4 OR ppb > 4 * b.q3) AND (ppb < m.q1 / 4 OR ppb > 4 * m.q3)
