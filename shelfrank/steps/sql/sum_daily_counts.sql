SELECT model, advertiser_id, count(product_id) AS score
FROM published WHERE date >= DATE '2024-04-25' GROUP BY ALL
