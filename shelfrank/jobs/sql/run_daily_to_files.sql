SELECT model,
       row_number() OVER (
           PARTITION BY model, date ORDER BY advertiser_id, score DESC, product_id) - 1 AS "index",
       advertiser_id, product_id, score, date
FROM (SELECT * FROM computed WHERE model = 'top_product_df'
      UNION ALL
      SELECT 'top_ctr_df', advertiser_id, product_id, date, ctr FROM zero_rule_lists)
WHERE date BETWEEN DATE '2024-05-13' AND DATE '2024-05-15'
