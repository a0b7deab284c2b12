SELECT * FROM published
ORDER BY model, advertiser_id, date DESC, score DESC NULLS FIRST, product_id NULLS LAST
