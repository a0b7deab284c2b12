SELECT date, advertiser_id, product_id, views FROM view_counts
