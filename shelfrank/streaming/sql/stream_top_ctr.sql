SELECT date, advertiser_id, product_id, ctr, position FROM ctr_lists
