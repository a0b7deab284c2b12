SELECT * FROM published WHERE date = DATE '2024-05-01'
ORDER BY model, advertiser_id, score DESC NULLS FIRST, product_id NULLS LAST
