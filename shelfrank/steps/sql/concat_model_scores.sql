(SELECT advertiser_id AS advertiser_id_top_product, count(product_id) AS scoring_iguales_top_product
 FROM top_product_df WHERE date >= DATE '2024-04-25' GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 20)
UNION ALL BY NAME
(SELECT advertiser_id AS advertiser_id_top_ctr, count(product_id) AS scoring_iguales_top_ctr
 FROM top_ctr_df WHERE date >= DATE '2024-04-25' GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 20)
