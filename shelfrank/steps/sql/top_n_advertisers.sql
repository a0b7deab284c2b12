SELECT advertiser_id, count(product_id) AS score
FROM top_product_df WHERE date >= DATE '2024-04-25' GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 20
