SELECT advertiser_id, product_id, date, ctr FROM ctr_lists WHERE date = DATE '2024-05-14'
