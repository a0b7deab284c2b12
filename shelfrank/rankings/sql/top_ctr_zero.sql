SELECT advertiser_id, product_id, date, ctr, position FROM zero_rule_lists
