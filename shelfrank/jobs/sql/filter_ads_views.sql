SELECT seq, advertiser_id, product_id, type, date, logged_at
FROM active_rows WHERE log = 'ads_views' AND date = DATE '2024-05-14'
