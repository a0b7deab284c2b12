SELECT date, advertiser_id, product_id, views FROM view_counts WHERE date = DATE '2024-05-14'
