SELECT advertiser_id, count(DISTINCT (date, product_id)) AS score
FROM published GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 20
