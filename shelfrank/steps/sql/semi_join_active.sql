SELECT * FROM product_views SEMI JOIN advertiser_ids USING (advertiser_id)
