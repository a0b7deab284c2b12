SELECT model, date, advertiser_id, product_id,
       CASE WHEN stored.score IS NULL THEN 'missing' WHEN computed.score IS NULL THEN 'extra'
            WHEN abs(stored.score - computed.score) > 1e-9 THEN 'changed' END AS difference,
       stored.score AS published, computed.score AS expected
FROM (SELECT * FROM published_lists WHERE score IS NOT NULL) AS stored
FULL JOIN computed USING (model, date, advertiser_id, product_id)
WHERE date BETWEEN DATE '2024-05-01' AND DATE '2024-05-04' AND difference IS NOT NULL
