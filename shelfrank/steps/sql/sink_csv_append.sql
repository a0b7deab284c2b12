SELECT model,
       row_number() OVER (
           PARTITION BY model, date
           ORDER BY advertiser_id, score DESC NULLS LAST, product_id NULLS FIRST) - 1 AS "index",
       advertiser_id, product_id, score, date
FROM published
