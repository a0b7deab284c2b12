SELECT * FROM product_views WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL
