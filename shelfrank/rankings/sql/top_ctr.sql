SELECT advertiser_id, product_id, date, impressions, clicks, ctr, position FROM ctr_lists
