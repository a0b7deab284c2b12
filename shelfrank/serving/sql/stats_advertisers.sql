SELECT DISTINCT advertiser_id FROM published
