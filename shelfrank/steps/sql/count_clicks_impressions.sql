SELECT date, advertiser_id, product_id, impressions, clicks, first_seen FROM ad_counts
