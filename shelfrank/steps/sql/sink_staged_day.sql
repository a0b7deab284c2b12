SELECT advertiser_id, product_id, date, views AS "count"
FROM view_lists WHERE date = DATE '2024-05-14'
