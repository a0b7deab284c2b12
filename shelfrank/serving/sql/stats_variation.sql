SELECT model, advertiser_id, count(product_id) AS score
FROM published WHERE date >= DATE '2024-04-25'
GROUP BY model, advertiser_id
QUALIFY row_number() OVER (PARTITION BY model ORDER BY count(product_id) DESC, advertiser_id) <= 20
