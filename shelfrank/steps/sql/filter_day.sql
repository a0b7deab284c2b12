SELECT advertiser_id, product_id, date, logged_at
FROM log_rows WHERE log = 'product_views' AND date = DATE '2024-05-14'
