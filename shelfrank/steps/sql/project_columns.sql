SELECT advertiser_id, product_id, date FROM published
